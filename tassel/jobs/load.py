"""Ingest student files. Every line is loaded as a record, quarantined or skipped."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.operators.partitioning import repartition_if_small
from tassel.operators.summaries import value_counts
from tassel.schema import RECORD_TYPES, to_ddl
from tassel.sources import folders
from tassel.sources.delimited import read_student_lines, stable_file_blocks
from tassel.sources.lines import LINE_KEY, RECORD, is_malformed, parse_lines
from tassel.sources.sinks import write_table

log = logging.getLogger(__name__)

ALL_COLUMNS = tuple(RECORD_TYPES)
MALFORMED = "malformed"
SKIPPED = "skipped"
QUARANTINE_TYPES = {
    "source": "string",
    "file_id": "bigint",
    "line_no": "bigint",
    "school_id": "bigint",
    "line_text": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class Delivery:
    """An ingested batch of files: typed records, quarantined lines and line counts by status."""

    records: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def load_student_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: Sequence[str] = ALL_COLUMNS,
) -> Delivery:
    """Validate every line at ``input_path`` against the student schema and write the results.

    Typed records go to ``lines/status=record``. Malformed lines are quarantined in
    ``lines/status=malformed`` with their source file, text and rejection reason. ``line_counts.json``
    counts all input lines by status. All fields are validated, even those omitted from ``columns``.

    The train/test split is keyed on student id, so records from files without ids get a surrogate
    key hashed from the file's name within the delivery and the line number.
    """
    with stable_file_blocks(spark, input_path):
        parsed_df = _read_and_parse(spark, input_path)
        if "name" in parsed_df.columns:
            surrogate_key = F.when(
                F.col("kind") == RECORD, F.xxhash64("name", "line_no")
            )
            parsed_df = parsed_df.withColumn(
                "student_id", F.coalesce("student_id", surrogate_key)
            )
        return _store_delivery(parsed_df, output_path, columns)


def load_text_files(spark: SparkSession, input_path: str, output_path: str) -> Delivery:
    """Load like ``load_student_files``, but with file and line lineage and no surrogate keys."""
    with stable_file_blocks(spark, input_path):
        return _store_delivery(
            _read_and_parse(spark, input_path), output_path, [*LINE_KEY, *ALL_COLUMNS]
        )


def open_delivery(spark: SparkSession, path: str) -> Delivery:
    """Read the delivery that ``load_student_files`` wrote to ``path``."""
    lines_df = read_parsed_lines(spark, f"{path}/lines")
    counts = folders.read_document(spark, f"{path}/line_counts.json")
    return Delivery(
        select_valid_records(lines_df), select_malformed_lines(lines_df), counts
    )


def write_parsed_lines(
    parsed_df: DataFrame, path: str, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Write parsed lines partitioned by ``status``, so the text is parsed only once.

    Valid records keep their typed values and malformed lines keep their raw text. Unused columns
    are null, which adds negligible storage in Parquet.
    """
    malformed = is_malformed()
    status = (
        F.when(F.col("kind") == RECORD, RECORD)
        .when(malformed, MALFORMED)
        .otherwise(SKIPPED)
    )
    quarantine_columns = [
        F.when(malformed | F.lit(name in columns), F.col(name).cast(data_type)).alias(
            name
        )
        for name, data_type in QUARANTINE_TYPES.items()
    ]
    record_columns = [name for name in columns if name not in QUARANTINE_TYPES]
    lines_df = parsed_df.select(
        *record_columns, *quarantine_columns, status.alias("status")
    )
    return write_table(lines_df, path, ["status"])


def read_parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines written by ``write_parsed_lines`` at or below ``path``."""
    schema = to_ddl(RECORD_TYPES | QUARANTINE_TYPES | {"status": "string"})
    return spark.read.schema(schema).parquet(path)


def select_valid_records(
    lines_df: DataFrame, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Select the valid, typed student records from the stored lines."""
    return lines_df.where(F.col("status") == RECORD).select(*columns)


def select_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Select the malformed lines with their quarantine columns."""
    return lines_df.where(F.col("status") == MALFORMED).select(*QUARANTINE_TYPES)


def _read_and_parse(spark: SparkSession, input_path: str) -> DataFrame:
    return parse_lines(
        repartition_if_small(read_student_lines(spark, input_path), LINE_KEY)
    )


def _store_delivery(
    parsed_df: DataFrame, output_path: str, columns: Sequence[str]
) -> Delivery:
    lines_df = write_parsed_lines(parsed_df, f"{output_path}/lines", columns)
    # Counting by the partition column reads no data columns and collects at most three rows.
    counts = dict.fromkeys((RECORD, MALFORMED, SKIPPED), 0)
    counts.update(value_counts(lines_df, "status").collect())
    folders.write_document(
        parsed_df.sparkSession, f"{output_path}/line_counts.json", counts
    )
    log.info("Loaded into %s: %s", output_path, counts)
    return Delivery(
        select_valid_records(lines_df, columns),
        select_malformed_lines(lines_df),
        counts,
    )
