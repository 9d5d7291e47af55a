"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tassel.runtime import new_scratch_path
from tassel.sources.tables import table_path
from tassel.streaming import deliveries, forecasts, requests, schools


def stream_outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all student lines and return the final outcome distribution."""
    input_path = table_path(data_dir, "student_lines")
    output_path = new_scratch_path(spark, "outcome-shares")
    deliveries.start_outcome_shares(spark, input_path, output_path).awaitTermination()
    return deliveries.read_outcome_shares(spark, output_path)


def stream_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all student lines and return the final correlation matrix."""
    input_path = table_path(data_dir, "student_lines")
    output_path = new_scratch_path(spark, "correlations")
    deliveries.start_correlations(spark, input_path, output_path).awaitTermination()
    return deliveries.read_correlations(spark, output_path)


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with each logistic model and return the stored responses."""
    input_path = table_path(data_dir, "score_requests")
    output_path = new_scratch_path(spark, "answers")
    terms_path = table_path(data_dir, "model_terms")
    requests.start_request_scoring(
        spark, input_path, output_path, terms_path
    ).awaitTermination()
    return requests.read_responses(spark, output_path)


def stream_daily_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all forecasts and return daily accuracy and weighted F1 per forecaster."""
    input_path = table_path(data_dir, "forecasts")
    output_path = new_scratch_path(spark, "daily-accuracy")
    students_path = table_path(data_dir, "students")
    forecasts.start_daily_accuracy(
        spark, input_path, output_path, students_path
    ).awaitTermination()
    return forecasts.read_daily_accuracy(spark, output_path)


def stream_school_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the final outcome counts per school."""
    input_path = table_path(data_dir, "student_changes")
    output_path = new_scratch_path(spark, "schools")
    students_path = table_path(data_dir, "students")
    schools.start_school_outcomes(
        spark, input_path, output_path, students_path
    ).awaitTermination()
    return schools.read_school_outcomes(spark, output_path, students_path)
