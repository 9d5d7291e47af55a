"""Streaming job that applies corrections, transfers and deletions to per-school outcome counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tassel.jobs.live_report import LiveOutcomeReport
from tassel.sources.tables import read_with_schema, read_stream_with_schema
from tassel.streaming.batches import start_stream


def start_school_outcomes(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    students_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``school_outcomes``, starting from the snapshot at ``students_path``.

    Batch replays are idempotent, because reapplying a change has no effect on the counts.
    """
    report = _school_report(spark, output_path, students_path)
    report.create_if_absent()
    changes = read_stream_with_schema(spark, input_path, "student_changes").select(
        "student_id", "changed_at", "change_id", "op", "school_id", "target"
    )
    return start_stream(
        changes, lambda batch, _: report.refresh(batch), output_path, interval
    )


def read_school_outcomes(
    spark: SparkSession, output_path: str, students_path: str
) -> DataFrame:
    """Read the latest table committed by ``start_school_outcomes``."""
    return _school_report(spark, output_path, students_path).read()


def _school_report(
    spark: SparkSession, output_path: str, students_path: str
) -> LiveOutcomeReport:
    students = read_with_schema(spark, students_path, "students")
    return LiveOutcomeReport(
        students, F.col("school_id"), f"{output_path}/school_outcomes"
    )
