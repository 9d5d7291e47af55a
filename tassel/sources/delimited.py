"""Readers for delimited text files."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tassel.functions.columns import constant_array
from tassel.operators.partitioning import broadcast_if_small
from tassel.runtime import checkpoint_eagerly, default_settings
from tassel.schema import FEATURES
from tassel.sources import folders
from tassel.sources.lines import SEPARATOR, STANDARD_LAYOUT, split_header_fields
from tassel.sources.tables import UNLIMITED_FILE_AGE, read_with_schema

# Maps header aliases in student files to canonical column names, which are also accepted.
HEADER_COLUMNS = {
    "Student ID": "student_id",
    "Marital status": "marital_status",
    "Gender": "gender",
    "Previous qualification (grade)": "previous_grade",
    "Admission grade": "admission_grade",
    "Age at enrollment": "age",
    "Scholarship": "scholarship",
    "Scholarship holder": "scholarship",
    "Mother qualification": "mother_qualification",
    "Mother's qualification": "mother_qualification",
    "Father qualification": "father_qualification",
    "Father's qualification": "father_qualification",
    "Mother occupation": "mother_occupation",
    "Mother's occupation": "mother_occupation",
    "Father occupation": "father_occupation",
    "Father's occupation": "father_occupation",
    "Units 1st sem": "sem1_units",
    "Curricular units 1st sem (enrolled)": "sem1_units",
    "Curricular units 1st sem (grade)": "sem1_grade",
    "Curricular units 2nd sem (grade)": "sem2_grade",
    "Unemployment rate": "unemployment_rate",
    "Inflation rate": "inflation_rate",
    "GDP": "gdp",
    "Target": "target",
}
# Columns that must appear in the header of a file with a non-standard layout.
REQUIRED_COLUMNS = (*FEATURES, "target")
MAX_FILES_PER_BATCH = 10_000
# Spark's default file open cost of 4 MiB limits each task to a few dozen small files.
TEXT_OPEN_COST_BYTES = 128 * 2**10


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = SEPARATOR,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read delimited files, taking column names from the header.

    If no schema is given, types are inferred at the cost of an extra scan.
    """
    return spark.read.csv(
        path, schema=schema, sep=sep, header=True, inferSchema=schema is None
    )


def read_student_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw student lines, each with its ``source`` file path.

    ``path`` contains either text files or Parquet files with one row per raw line. Lines from
    text files also include the header ``layout`` and the file ``name`` relative to ``path``.
    Their ``file_id`` is that name if it is numeric and its hash otherwise, so IDs are stable when
    the directory moves. Read and consume the result within ``stable_file_blocks``.
    """
    if not _is_parquet(path):
        # Reuse one file listing for both format detection and the text scan.
        text_df = spark.read.text(path)
        sample_file = text_df.select("_metadata.file_path").first()
        if sample_file is None or not _is_parquet(sample_file.file_path):
            return _number_lines(text_df, _path_depth(spark, path))
    return read_with_schema(spark, path, "student_lines").withColumn(
        "source", F.col("_metadata.file_path")
    )


def stream_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` of each existing or new file in a directory, in bounded micro-batches."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(path, "binaryFile", schema).select("path")


@contextmanager
def stable_file_blocks(spark: SparkSession, path: str | None = None) -> Iterator[None]:
    """Keep file splits consistent across scans in this context, even if the executor count changes.

    If ``path`` is given and has no ``.parquet`` suffix, also lower the file open cost so that one
    task can read hundreds of small files.
    """
    defaults = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    if path is not None and not _is_parquet(path):
        defaults["spark.sql.files.openCostInBytes"] = str(TEXT_OPEN_COST_BYTES)
    with default_settings(spark, defaults):
        yield


def parse_header_layout(header: Column) -> Column:
    """Parse a header into a layout struct for ``parse_lines``, or null for the standard layout.

    Fields are resolved by position only if every recognised column is in its standard position.
    Otherwise they are resolved by name. In that case, a missing required column or a duplicate
    column sets ``fault``, which causes the file's lines to be quarantined.
    """
    aliases = {name.lower(): column for name, column in HEADER_COLUMNS.items()}
    aliases |= {column: column for column in STANDARD_LAYOUT}
    alias_map = F.create_map(*map(F.lit, chain.from_iterable(aliases.items())))
    names = F.transform(
        split_header_fields(header),
        lambda field: F.try_element_at(
            alias_map, F.lower(F.btrim(field, F.lit('" \t')))
        ),
    )
    standard_names = constant_array(STANDARD_LAYOUT, "string")
    matched_names = F.array_compact(names)
    has_mismatch = F.array_contains(
        F.zip_with(names, standard_names, lambda actual, expected: actual != expected),
        True,
    )
    missing_names = F.array_except(
        constant_array(REQUIRED_COLUMNS, "string"), matched_names
    )
    error = F.when(
        F.size(missing_names) > 0,
        F.concat(F.lit("the header lacks "), F.array_join(missing_names, ", ")),
    ).when(
        F.size(F.array_distinct(matched_names)) < F.size(matched_names),
        "the header names a column twice",
    )
    positions = F.transform(
        standard_names, lambda name: (F.array_position(names, name) - 1).cast("int")
    )
    resolve_by_name = has_mismatch | (
        error.isNull() & (F.size(names) != len(STANDARD_LAYOUT))
    )
    field_count = F.size(names).alias("width")
    layout = F.struct(field_count, positions.alias("positions"), error.alias("fault"))
    return F.when(resolve_by_name, layout)


def read_text_lines(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read numbered lines from the text files at ``path``, optionally restricted to ``files``."""
    paths = (
        path
        if files is None
        else [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file) for file in files]
    )
    return _number_lines(spark.read.text(paths), _path_depth(spark, path))


def _number_lines(text_df: DataFrame, depth: int) -> DataFrame:
    """Add line numbers and file metadata, stripping ``depth`` leading directories from file names.

    A large file is split into blocks read by separate tasks, and each task needs the file's header
    and its block's line offset. An initial scan checkpoints this metadata as one row per block;
    the text itself is never persisted.
    """
    block_keys = ["source", "block", "block_bytes"]
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("block_bytes"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line_text"),
    )
    # A numeric key sorts faster than a path and keeps the index small enough to broadcast.
    # Row IDs never overlap between blocks, so a hash collision would fail the bounds check below.
    lines_df = lines_df.withColumn("block_id", F.xxhash64(*block_keys))
    block_stats = lines_df.groupBy("block_id", *block_keys).agg(
        F.count("*").alias("lines"),
        F.min("row").alias("first_row"),
        F.min_by("line_text", "row").alias("first_line"),
    )
    file_window = Window.partitionBy("source").orderBy("block")
    file_name = F.regexp_replace(
        "source", rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    file_number = F.regexp_extract(
        file_name, r"\A(-?[0-9]+)(\.[A-Za-z][^/]*)?\z", 1
    ).try_cast("bigint")
    block_index = checkpoint_eagerly(
        block_stats.withColumn(
            "header", F.first("first_line").over(file_window)
        ).select(
            "block_id",
            "first_row",
            "lines",
            (F.sum("lines").over(file_window) - F.col("lines")).alias("lines_before"),
            file_name.alias("name"),
            F.coalesce(file_number, F.xxhash64(file_name)).alias("file_id"),
            parse_header_layout(F.col("header")).alias("layout"),
        )
    )
    block_line_no = F.col("row") - F.col("first_row") + 1
    line_no = F.when(
        block_line_no.between(1, F.col("lines")), F.col("lines_before") + block_line_no
    ).otherwise(
        F.raise_error(F.concat("source", F.lit(" was not cut alike by two scans")))
    )
    return lines_df.join(broadcast_if_small(block_index), "block_id", "left").select(
        "file_id",
        line_no.alias("line_no"),
        F.lit(None).cast("bigint").alias("school_id"),
        "line_text",
        "source",
        "name",
        "layout",
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _path_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the base directory of ``path``, which may be a directory, file or glob."""
    absolute_path = re.sub(r"\A[^/]*(//[^/]*)?", "", folders.qualify_path(spark, path))
    literal_prefix, *glob_suffix = re.split(r"[*?\[{]", absolute_path, maxsplit=1)
    return literal_prefix.count("/") - bool(glob_suffix or folders.is_file(spark, path))
