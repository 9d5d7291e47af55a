"""Data quality checks and end-to-end jobs on the raw student files."""

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs import training
from tassel.jobs.dashboard import run_dashboard_tables
from tassel.jobs.full_run import run_full_analysis
from tassel.jobs.load import load_student_files
from tassel.jobs.reports import run_descriptive_reports, run_file_correlations
from tassel.plans import deliveries
from tassel.plans.graduation import get_test_rows
from tassel.runtime import new_scratch_path
from tassel.sources.tables import read_table, table_path


def student_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student files into a typed table, quarantining malformed lines."""
    return load_student_files(spark, *_job_paths(spark, data_dir)).records


def student_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined during loading, with their sender and rejection reason."""
    load_result = load_student_files(spark, *_job_paths(spark, data_dir), columns=[])
    return load_result.quarantine.drop("source")


def student_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed and duplicate lines per school."""
    return deliveries.student_files_audit(read_table(spark, data_dir, "student_lines"))


def student_files_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types from its header and values."""
    return deliveries.student_files_column_types(
        read_table(spark, data_dir, "student_lines")
    )


def feature_text_to_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's model features as doubles, returning null for unparseable values."""
    return deliveries.feature_text_to_numbers(
        read_table(spark, data_dir, "student_lines")
    )


def descriptive_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six descriptive reports as JSON and return their union."""
    return run_descriptive_reports(spark, *_job_paths(spark, data_dir))


def file_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between each file's numeric columns and publish them as JSON."""
    return run_file_correlations(spark, *_job_paths(spark, data_dir))


def dashboard_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 13 chart tables as JSON and return their summary metrics."""
    return run_dashboard_tables(spark, *_job_paths(spark, data_dir))


def outcome_softmax_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a softmax model of all three outcomes and return the scored test set."""
    return training.run_softmax_training(spark, *_job_paths(spark, data_dir)).scored


def graduation_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an elastic-net logistic graduation model and return the scored test set."""
    run = training.run_graduation_training(
        spark, *_job_paths(spark, data_dir), "logistic"
    )
    return get_test_rows(run.scored).drop("is_test")


def graduation_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a graduation decision tree and score all valid records."""
    run = training.run_graduation_training(spark, *_job_paths(spark, data_dir), "tree")
    return run.scored


def graduation_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a graduation random forest and score all valid records."""
    run = training.run_graduation_training(
        spark, *_job_paths(spark, data_dir), "forest"
    )
    return run.scored


def graduation_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a naive Bayes graduation model and score all valid records.

    The result includes each record's feature buckets.
    """
    run = training.run_graduation_training(spark, *_job_paths(spark, data_dir), "bayes")
    return run.scored


def graduation_model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the terms of the logistic graduation model for downstream systems."""
    return training.run_model_export(spark, *_job_paths(spark, data_dir)).drop(
        "model_name"
    )


def graduation_forest_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nodes of the graduation random forest for downstream systems."""
    return training.run_model_export(spark, *_job_paths(spark, data_dir), "forest")


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports, chart tables and five models from the files and return the manifest."""
    return run_full_analysis(spark, *_job_paths(spark, data_dir))


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the ``student_lines`` input path and a new scratch output path."""
    return table_path(data_dir, "student_lines"), new_scratch_path(
        spark, "student-files"
    )
