"""Format definition and line parser for incoming student files.

Line 1 of a file is its header. Every semicolon separates two fields, one pair of double quotes
around a whole field is dropped, nothing is trimmed, and an empty field is null. Numbers are
plain ASCII: no decimal commas, spaces, suffixes or hexadecimal digits. ``NaN`` and doubles that
overflow are valid and parsed as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array
from tassel.functions.numbers import finite_or_null
from tassel.schema import RECORD_TYPES, to_ddl

LINE_KEY = ("file_id", "line_no")
SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
INTEGER_PATTERN = r"[-+]?[0-9]++"
DECIMAL_PATTERN = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"

# Line kinds, in order of precedence.
HEADER = "header"
BLANK = "blank"
WRONG_WIDTH = "wrong_width"
BAD_VALUES = "bad_values"
RECORD = "record"

# Default column order, unless overridden by the file's header.
STANDARD_LAYOUT = tuple(RECORD_TYPES)

_NUMBER_TYPES = {
    name: dtype for name, dtype in RECORD_TYPES.items() if name != "target"
}
_QUOTED_FIELD = r'(?<![^;])"([^;]*)"(?![^;])'
# Spark's number parsing also accepts padding, suffixes, non-ASCII digits, "Infinity" and a signed
# NaN. On text that matches this pattern, it accepts exactly the numbers the file format allows.
# This costs one cheap regex match per line instead of a full match per field.
_NUMERIC_CHARS_PATTERN = r"\A(?:[-+.eE;0123456789]++|(?<![-+])NaN)*+\z"


def strip_quotes(text: Column) -> Column:
    """Remove the quotes that enclose whole fields in a line."""
    return F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_FIELD, "$1")
    ).otherwise(text)


def split_fields(text: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    return F.split(strip_quotes(text), SEPARATOR)


def split_header_fields(text: Column) -> Column:
    """Split a header line into fields, stripping any leading byte order mark."""
    return split_fields(F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""))


def field_count(text: Column) -> Column:
    """Count the fields in a line without splitting it."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(SEPARATOR))) + 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind``, the ``reason`` if it is malformed, and the typed student columns.

    The student columns are null unless the kind is RECORD. Supports streaming DataFrames. The
    input may have a ``layout`` struct with the expected ``width``, the zero-based ``positions`` of
    the standard columns (-1 if absent), and any header error in ``fault``. A layout without
    ``student_id`` produces records with a null ID.
    """
    id_check_passed = F.isnotnull("_numbers.student_id") | ~F.col("_needs_id")
    is_record = F.isnotnull("_numbers") & F.isnull("_numbers.invalid") & id_check_passed
    kind = (
        F.when(is_record, RECORD)
        .when(F.col("line_no") == 1, HEADER)
        .when(F.col("line_text") == "", BLANK)
        .when(F.col("_width") != F.col("_expected"), WRONG_WIDTH)
        .otherwise(BAD_VALUES)
    )
    target = F.nullif(F.substring_index("_text", SEPARATOR, -1), F.lit(""))
    return (
        _parse_numeric_fields(_normalize_layout(lines))
        .withColumns({"kind": kind, "_record": F.when(is_record, F.col("_numbers"))})
        .select(
            *lines.columns,
            "kind",
            _malformed_reason().alias("reason"),
            *[_numeric_column(name).alias(name) for name in _NUMBER_TYPES],
            F.when(is_record, target).alias("target"),
        )
    )


def records_of(parsed_lines: DataFrame) -> DataFrame:
    """Select the valid, typed student records from parsed lines."""
    return parsed_lines.where(F.col("kind") == RECORD).select(*RECORD_TYPES)


def is_malformed() -> Column:
    """Return a predicate matching data lines that failed to parse."""
    return F.col("kind").isin(WRONG_WIDTH, BAD_VALUES)


def _normalize_layout(lines: DataFrame) -> DataFrame:
    """Add the unquoted ``_text`` in the standard layout, its ``_width``, and validation columns."""
    text = F.col("_text")
    lines = lines.withColumn("_text", strip_quotes(F.col("line_text")))
    lines = lines.withColumn("_width", field_count(text))
    validation_cols = {
        "_expected": F.lit(len(STANDARD_LAYOUT)),
        "_needs_id": F.lit(True),
        "_fault": F.lit(None).cast("string"),
    }
    if "layout" not in lines.columns:
        return lines.withColumns(validation_cols)

    layout = F.col("layout")
    has_layout = F.isnotnull("layout")
    fields = [
        F.get("_fields", layout["positions"][i]) for i in range(len(STANDARD_LAYOUT))
    ]
    reordered = F.when(
        has_layout, F.array_join(F.array(*fields), SEPARATOR, "")
    ).otherwise(text)
    overrides = [layout["width"], layout["positions"][0] >= 0, layout["fault"]]
    validation_cols = {
        name: F.coalesce(value, validation_cols[name])
        for name, value in zip(validation_cols, overrides)
    }
    split_lines = lines.withColumn(
        "_fields", F.when(has_layout, F.split(text, SEPARATOR))
    )
    return split_lines.withColumns(validation_cols | {"_text": reordered})


def _parse_numeric_fields(lines: DataFrame) -> DataFrame:
    """Add the raw numeric fields as ``_numerals`` and their parsed values as ``_numbers``.

    If any field fails to parse, ``_numbers`` is null or has its ``invalid`` field set.
    """
    numeric_text = F.col("_numerals")
    should_parse = (
        (F.col("line_no") != 1)
        & (F.col("_width") == F.col("_expected"))
        & F.isnull("_fault")
    )
    options = {"sep": SEPARATOR, "columnNameOfCorruptRecord": "invalid"}
    parsed = F.from_csv(
        numeric_text, to_ddl({**_NUMBER_TYPES, "invalid": "string"}), options
    )
    numbers = F.when(should_parse & numeric_text.rlike(_NUMERIC_CHARS_PATTERN), parsed)
    return (
        lines.withColumn(
            "_numerals", F.substring_index("_text", SEPARATOR, len(_NUMBER_TYPES))
        )
        # The explode blocks predicate pushdown, so downstream filters cannot cause a second parse.
        .withColumn("_numbers", F.explode(F.array(numbers)))
    )


def _numeric_column(name: str) -> Column:
    value = F.col(f"_record.{name}")
    return finite_or_null(value) if _NUMBER_TYPES[name] == "double" else value


def _malformed_reason() -> Column:
    width_error = F.format_string("expected %d fields, found %d", "_expected", "_width")
    field_error = _first_field_error(F.col("_numerals"))
    line_error = F.when(F.col("kind") == WRONG_WIDTH, width_error).otherwise(
        field_error
    )
    return F.when(is_malformed(), F.coalesce("_fault", line_error))


def _first_field_error(numeric_text: Column) -> Column:
    """Return the first field error in a line of the expected width. Runs only on malformed lines."""

    def validate_field(field: Column, spec: Column) -> Column:
        is_castable = F.lit(False)
        for dtype in sorted(set(_NUMBER_TYPES.values())):
            is_castable |= (spec["kind"] == dtype) & field.try_cast(dtype).isNotNull()
        is_valid = (field == "") | (field.rlike(_NUMERIC_CHARS_PATTERN) & is_castable)
        return F.when(
            ~is_valid, F.concat_ws(" is not a valid ", spec["name"], spec["kind"])
        )

    column_specs = [
        {"name": name, "kind": dtype} for name, dtype in _NUMBER_TYPES.items()
    ]
    spec_array = constant_array(column_specs, "struct<name string, kind string>")
    errors = F.array_compact(
        F.zip_with(F.split(numeric_text, SEPARATOR), spec_array, validate_field)
    )
    return F.coalesce(F.get(errors, 0), F.lit("student_id is missing"))
