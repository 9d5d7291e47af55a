"""Data quality checks on delivered student files, used to follow up with the sending schools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import name_at
from tassel.functions.numbers import INT_MAX, INT_MIN, finite_or_null, row_sum
from tassel.operators.partitioning import repartition_if_small
from tassel.operators.tables import cast_double
from tassel.schema import FEATURES
from tassel.sources.lines import (
    BAD_VALUES,
    BLANK,
    BYTE_ORDER_MARK,
    DECIMAL_PATTERN,
    HEADER,
    INTEGER_PATTERN,
    LINE_KEY,
    RECORD,
    STANDARD_LAYOUT,
    WRONG_WIDTH,
    field_count,
    parse_lines,
    split_fields,
)

EXPECTED_FIELD_COUNT = len(STANDARD_LAYOUT)
# Ordered from narrowest to widest: each type can hold every value of the preceding types.
FIELD_TYPES = ("int", "bigint", "double", "string")
AUDITED_LINE_KINDS = {
    "header_lines": HEADER,
    "blank_lines": BLANK,
    "wrong_width": WRONG_WIDTH,
    "bad_values": BAD_VALUES,
    "records": RECORD,
}


def student_files_audit(lines: DataFrame) -> DataFrame:
    """Count files, lines of each kind and records with a duplicate student ID per school."""
    kind_counts = [
        F.count_if(F.col("kind") == kind).alias(name)
        for name, kind in AUDITED_LINE_KINDS.items()
    ]
    by_student = (
        parse_lines(repartition_if_small(lines, LINE_KEY))
        .groupBy("school_id", "student_id")
        .agg(*kind_counts)
    )
    with_duplicate_counts = by_student.withColumn(
        "repeated_ids", F.greatest(F.col("records") - 1, F.lit(0))
    )
    # Counting files skips the line text, so a separate scan is cheaper than a second distinct count.
    files = lines.select("school_id", "file_id").distinct()
    return (
        with_duplicate_counts.unionByName(files, allowMissingColumns=True)
        .groupBy("school_id")
        .agg(
            F.count("file_id").alias("files"),
            *[
                F.sum(name).alias(name)
                for name in (*AUDITED_LINE_KINDS, "repeated_ids")
            ],
        )
    )


def student_files_column_types(lines: DataFrame) -> DataFrame:
    """Infer the name and narrowest compatible type of each column in each file.

    This matches schema inference, so a single malformed value widens the column's type.
    """
    is_header = F.col("line_no") == 1
    text = F.col("line_text")
    parsable_text = F.when(
        is_header, F.regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    ).when(field_count(text) == EXPECTED_FIELD_COUNT, text)
    field = F.nullif(F.get("fields", F.col("position") - 1), F.lit(""))
    exploded_fields = (
        repartition_if_small(lines, LINE_KEY)
        .select("file_id", "line_no", parsable_text.alias("line_text"))
        .select("file_id", "line_no", split_fields(text).alias("fields"))
        .withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.lit(EXPECTED_FIELD_COUNT)))
        )
        .select(
            "file_id",
            "position",
            F.when(is_header, field).alias("name"),
            F.when(~is_header, field).alias("value"),
        )
    )
    # Group by name first: aggregating a string would force a sort-based aggregation of all fields.
    partial_stats = exploded_fields.groupBy("file_id", "position", "name").agg(
        F.max(infer_type_index(F.col("value"))).alias("type_no"),
        F.count("value").alias("values"),
    )
    return partial_stats.groupBy("file_id", "position").agg(
        F.max("name").alias("column_name"),
        F.coalesce(name_at(F.max("type_no"), FIELD_TYPES), F.lit("string")).alias(
            "inferred_type"
        ),
        F.sum("values").alias("value_count"),
    )


def feature_text_to_numbers(lines: DataFrame) -> DataFrame:
    """Parse model features as doubles from data lines with the expected field count.

    This is more permissive than the loader: padding and fractional ages are allowed, and an invalid
    field becomes null instead of rejecting the line. ``unreadable`` counts the invalid fields.
    """
    text = F.col("line_text")
    fields = {name: F.col("fields")[STANDARD_LAYOUT.index(name)] for name in FEATURES}
    number_pattern = rf"\A *+{DECIMAL_PATTERN} *+\z"
    numeric_strings = (
        repartition_if_small(lines, LINE_KEY)
        .where((F.col("line_no") != 1) & (field_count(text) == EXPECTED_FIELD_COUNT))
        .select(*LINE_KEY, split_fields(text).alias("fields"))
        .withColumns(
            {
                name: F.when(field.rlike(number_pattern), field)
                for name, field in fields.items()
            }
        )
    )
    invalid_count = row_sum(
        ((field != "") & finite_or_null(name).isNull()).cast("int")
        for name, field in fields.items()
    )
    return cast_double(numeric_strings, FEATURES).select(
        *LINE_KEY,
        *[finite_or_null(name).alias(name) for name in FEATURES],
        invalid_count.alias("unreadable"),
    )


def infer_type_index(value: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest compatible type, or null for null input."""
    int_index, bigint_index, double_index, string_index = range(len(FIELD_TYPES))
    fits_int = value.try_cast("bigint").between(INT_MIN, INT_MAX)
    integral_type_index = (
        F.when(fits_int, int_index)
        .when(~fits_int, bigint_index)
        .otherwise(double_index)
    )
    return (
        F.when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), integral_type_index)
        .when(value.rlike(rf"\A(?:{DECIMAL_PATTERN}|NaN)\z"), double_index)
        .when(value.isNotNull(), string_index)
    )
