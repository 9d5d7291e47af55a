"""Queries that export the student register and update it from its change log."""

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs import exports
from tassel.jobs.live_report import run_dropout_report_refresh
from tassel.jobs.register import run_monthly_merges, run_register_merge
from tassel.plans import changes
from tassel.runtime import new_scratch_path
from tassel.sources.tables import read_students, read_table, table_path


def students_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each student's chart data as a JSON object with the dashboard's field names."""
    students = read_students(spark, data_dir)
    return exports.export_students_json(
        students, new_scratch_path(spark, "json-export")
    )


def dropout_roster_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the roster of all dropouts, numbered in order of admission grade."""
    students = read_students(spark, data_dir)
    return exports.write_dropout_roster(students, new_scratch_path(spark, "roster"))


def students_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes into the stored register and return the result."""
    return run_register_merge(
        spark,
        table_path(data_dir, "student_changes"),
        new_scratch_path(spark, "register"),
        table_path(data_dir, "students"),
    )


def register_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and summarise each monthly batch of register changes, including late arrivals."""
    return run_monthly_merges(
        spark,
        table_path(data_dir, "student_changes"),
        new_scratch_path(spark, "register"),
        table_path(data_dir, "students"),
    )


def dropout_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report by admission grade before and after applying the change log."""
    return run_dropout_report_refresh(
        spark,
        table_path(data_dir, "student_changes"),
        new_scratch_path(spark, "dropout-report"),
        table_path(data_dir, "students"),
    )


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outcome transitions in the change log, including inserts and deletes."""
    change_log = read_table(spark, data_dir, "student_changes")
    return changes.outcome_transitions(read_students(spark, data_dir), change_log)
