"""Streaming jobs over incoming student files. Late and duplicate lines are all counted."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tassel.jobs.load import write_parsed_lines, select_valid_records
from tassel.operators.correlation import (
    correlations_from_moments,
    merge_moments,
    pair_moments,
)
from tassel.operators.partitioning import repartition_if_small
from tassel.operators.summaries import value_counts, with_percentage
from tassel.schema import MEASURES
from tassel.sources.delimited import (
    read_text_lines,
    stable_file_blocks,
    stream_file_paths,
)
from tassel.sources.lines import LINE_KEY, parse_lines, records_of
from tassel.sources.sinks import write_json
from tassel.sources.tables import read_stream_with_schema
from tassel.sources.versions import DoubleBufferedOutput
from tassel.streaming.batches import merge_into_totals, batch_path, start_stream

# Lines arrive either as Parquet rows or in raw text files from schools.
FileFormat = Literal["parquet", "text"]
BatchHandler = Callable[[DataFrame, int], None]


def start_outcome_shares(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    interval: str | None = None,
    file_format: FileFormat = "parquet",
) -> StreamingQuery:
    """Append records and quarantined lines to ``lines`` and update ``outcome_shares`` per batch."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("target").agg(F.sum("count").alias("count"))

    def handle_batch(lines: DataFrame, batch_id: int) -> None:
        written_lines = write_parsed_lines(
            _repartition_and_parse(lines), batch_path(f"{output_path}/lines", batch_id)
        )
        counts = value_counts(select_valid_records(written_lines), "target")
        totals = merge_into_totals(
            counts, sum_counts, f"{output_path}/totals", batch_id
        )
        with DoubleBufferedOutput(
            spark, f"{output_path}/outcome_shares"
        ).replacing() as target_dir:
            write_json(with_percentage(totals), target_dir)

    stream_and_handler = _build_stream_and_handler(
        spark, input_path, file_format, handle_batch
    )
    return start_stream(*stream_and_handler, output_path, interval)


def read_outcome_shares(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest outcome shares published by ``start_outcome_shares``."""
    schema = "target string, count bigint, percentage double"
    return spark.read.json(
        DoubleBufferedOutput(spark, f"{output_path}/outcome_shares").current(), schema
    )


def start_correlations(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    interval: str | None = None,
    file_format: FileFormat = "parquet",
) -> StreamingQuery:
    """Incrementally update ``correlations``, retaining only the moments of earlier batches."""

    def handle_batch(lines: DataFrame, batch_id: int) -> None:
        moments = pair_moments(records_of(_repartition_and_parse(lines)), MEASURES)
        totals = merge_into_totals(
            moments, merge_moments, f"{output_path}/totals", batch_id
        )
        correlations = correlations_from_moments(totals, MEASURES).withColumnRenamed(
            "pair_count", "records"
        )
        with DoubleBufferedOutput(
            spark, f"{output_path}/correlations"
        ).replacing() as target_dir:
            write_json(correlations.drop("segment"), target_dir)

    stream_and_handler = _build_stream_and_handler(
        spark, input_path, file_format, handle_batch
    )
    return start_stream(*stream_and_handler, output_path, interval)


def read_correlations(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the latest pairwise correlations published by ``start_correlations``."""
    schema = "feature1 string, feature2 string, records bigint, correlation double"
    return spark.read.json(
        DoubleBufferedOutput(spark, f"{output_path}/correlations").current(), schema
    )


def _build_stream_and_handler(
    spark: SparkSession,
    input_path: str,
    file_format: FileFormat,
    handle_lines: BatchHandler,
) -> tuple[DataFrame, BatchHandler]:
    """Return the input stream and a handler that passes each batch's lines to ``handle_lines``."""
    if file_format == "parquet":
        lines = read_stream_with_schema(spark, input_path, "student_lines")
        return lines.withColumn("source", F.col("_metadata.file_path")), handle_lines
    if file_format != "text":
        raise ValueError(
            f"file_format must be 'parquet' or 'text', not {file_format!r}"
        )

    def handle_files(files: DataFrame, batch_id: int) -> None:
        paths = [path for (path,) in files.collect()]
        with stable_file_blocks(files.sparkSession, input_path):
            handle_lines(
                read_text_lines(files.sparkSession, input_path, paths), batch_id
            )

    return stream_file_paths(spark, input_path), handle_files


def _repartition_and_parse(lines: DataFrame) -> DataFrame:
    return parse_lines(repartition_if_small(lines, LINE_KEY))
