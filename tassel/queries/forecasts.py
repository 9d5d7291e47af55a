"""Queries that evaluate forecasts made by staff and legacy tools."""

from pyspark.sql import DataFrame, SparkSession

from tassel.plans import forecasts
from tassel.sources.tables import read_students, read_table


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 per forecaster."""
    return forecasts.forecast_metrics(*_read_input_tables(spark, data_dir))


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual and predicted outcomes per forecaster."""
    return forecasts.forecast_confusion_matrix(*_read_input_tables(spark, data_dir))


def forecast_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per forecaster and outcome."""
    return forecasts.forecast_class_metrics(*_read_input_tables(spark, data_dir))


def forecast_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each forecaster's errors by gender, scholarship and marital status."""
    return forecasts.forecast_errors_by_group(*_read_input_tables(spark, data_dir))


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score per forecaster."""
    return forecasts.forecast_roc_auc(*_read_input_tables(spark, data_dir))


def forecast_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each forecaster's errors across decision thresholds."""
    return forecasts.forecast_threshold_sweep(*_read_input_tables(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's predicted probabilities with observed frequencies."""
    return forecasts.forecast_calibration(*_read_input_tables(spark, data_dir))


def forecast_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correctly predicted dropouts and graduations per forecaster, with lead time in days."""
    changes = read_table(spark, data_dir, "student_changes")
    return forecasts.forecast_lead_time(*_read_input_tables(spark, data_dir), changes)


def _read_input_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecasts"), read_students(spark, data_dir)
