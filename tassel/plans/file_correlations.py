"""Correlations between numeric columns in delivered files with arbitrary schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import name_at
from tassel.functions.numbers import (
    correlation_from_sums,
    finite_or_null,
    zero_if_negligible,
)
from tassel.operators.correlation import array_pair_moments
from tassel.operators.partitioning import broadcast_if_small, repartition_if_small
from tassel.plans.deliveries import FIELD_TYPES, infer_type_index
from tassel.runtime import checkpoint_eagerly
from tassel.sources.lines import (
    LINE_KEY,
    field_count,
    split_header_fields,
    split_fields,
)

# Bigint columns are excluded because they hold keys rather than measures.
CORRELATION_COLUMN_TYPES = ("int", "double")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return ``position``, ``column_name`` and ``inferred_type`` per file and header field.

    Uses the narrowest type compatible with all lines that have the same field count as the header.
    """
    headers = checkpoint_eagerly(
        lines.where(F.col("line_no") == 1).select(
            "file_id", split_header_fields(F.col("line_text")).alias("names")
        )
    )
    field_counts = headers.select("file_id", F.size("names").alias("width"))
    column_types = (
        _rows(lines, field_counts)
        .select("file_id", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_id", "index")
        .agg(F.max(infer_type_index(F.nullif("field", F.lit("")))).alias("type_no"))
    )
    column_names = headers.select(
        "file_id", F.posexplode("names").alias("index", "name")
    )
    return column_names.join(column_types, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        F.nullif("name", F.lit("")).alias("column_name"),
        F.coalesce(name_at("type_no", FIELD_TYPES), F.lit("string")).alias(
            "inferred_type"
        ),
    )


def file_correlations(lines: DataFrame, file_schemas: DataFrame) -> DataFrame:
    """Compute Pearson correlations per file for numeric column pairs from ``infer_file_schemas``.

    Empty and non-finite values are treated as zero. Constant columns yield a null correlation.
    """
    column_info = F.struct("position", "column_name")
    numeric_columns = F.collect_list(
        F.when(F.col("inferred_type").isin(*CORRELATION_COLUMN_TYPES), column_info)
    )
    file_metadata = checkpoint_eagerly(
        file_schemas.groupBy("file_id")
        .agg(
            F.max("position").alias("width"),
            F.sort_array(numeric_columns).alias("kept"),
        )
        .where(F.size("kept") > 1)
    )

    def parse_numeric_field(position: Column) -> Column:
        return F.coalesce(
            finite_or_null(F.col("fields")[position - 1].try_cast("double")), F.lit(0.0)
        )

    numeric_rows = _rows(
        lines, file_metadata.select("file_id", "width", "kept.position")
    ).select(
        F.col("file_id").alias("segment"),
        F.transform("position", parse_numeric_field).alias("values"),
    )
    moments = array_pair_moments(numeric_rows).withColumnRenamed("segment", "file_id")
    first, second = (
        F.col("kept")[index]
        for index in _pair_indices(F.col("pair_no"), F.size("kept"))
    )
    correlation = correlation_from_sums(
        F.col("cross"), F.col("squares1"), F.col("squares2")
    )
    return moments.join(broadcast_if_small(file_metadata), "file_id").select(
        "file_id",
        first["position"].alias("position1"),
        second["position"].alias("position2"),
        first["column_name"].alias("feature1"),
        second["column_name"].alias("feature2"),
        F.col("pair_count").alias("row_count"),
        zero_if_negligible(correlation).alias("correlation"),
    )


def _rows(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Keep data lines whose field count matches the file's ``width`` and split them into ``fields``."""
    text = F.col("line_text")
    data_lines = lines.where((F.col("line_no") != 1) & (text != "")).select(
        *LINE_KEY, text
    )
    joined = repartition_if_small(data_lines, LINE_KEY).join(
        broadcast_if_small(file_metadata), "file_id"
    )
    valid_lines = joined.where(field_count(text) == F.col("width"))
    return valid_lines.withColumn("fields", split_fields(text))


def _pair_indices(pair_index: Column, num_columns: Column) -> tuple[Column, Column]:
    """Convert a row-major index into the strict upper triangle to (row, column) matrix indices."""
    reverse_index = num_columns.cast("bigint") * (num_columns - 1) / 2 - 1 - pair_index
    row_from_end = F.floor((F.sqrt(8 * reverse_index + 1) - 1) / 2)
    column_from_end = reverse_index - row_from_end * (row_from_end + 1) / 2
    return (num_columns - 2 - row_from_end).cast("int"), (
        num_columns - 1 - column_from_end
    ).cast("int")
