"""Queries for scoring with saved and exported models and detecting feature drift."""

from pyspark.sql import DataFrame, SparkSession

from tassel.jobs.request_model import (
    run_outcome_scoring,
    run_request_model_training,
    run_request_scoring,
)
from tassel.jobs.training import run_softmax_training
from tassel.plans import profiles, scoring
from tassel.runtime import new_scratch_path
from tassel.sources.tables import read_students, read_table, table_path


def score_with_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with each logistic model's coefficients from ``model_terms``."""
    requests = read_table(spark, data_dir, "score_requests")
    return scoring.logistic_request_scores(
        requests, read_table(spark, data_dir, "model_terms")
    )


def score_with_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete request with each tree or forest stored in ``model_nodes``."""
    requests = read_table(spark, data_dir, "score_requests")
    return scoring.tree_request_scores(
        requests, read_table(spark, data_dir, "model_nodes")
    )


def request_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each stored tree's score, relative to the median student."""
    requests, nodes = (
        read_table(spark, data_dir, name) for name in ("score_requests", "model_nodes")
    )
    return scoring.tree_score_explanations(
        requests, nodes, read_students(spark, data_dir)
    )


def at_risk_students_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten enrolled students least likely to graduate per school and logistic model."""
    terms = read_table(spark, data_dir, "model_terms")
    return scoring.at_risk_students_by_school(read_students(spark, data_dir), terms)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a naive Bayes model, then score every complete request."""
    output_path = new_scratch_path(spark, "request-model")
    model_path = run_request_model_training(
        spark, table_path(data_dir, "students"), output_path
    )
    return run_request_scoring(
        spark, table_path(data_dir, "score_requests"), output_path, model_path
    )


def outcome_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a softmax model, then predict outcome probabilities per request."""
    output_path = new_scratch_path(spark, "outcome-model")
    run_softmax_training(spark, table_path(data_dir, "student_lines"), output_path)
    requests_path = table_path(data_dir, "score_requests")
    return run_outcome_scoring(
        spark, requests_path, output_path, f"{output_path}/model"
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the scoring requests relative to the students table."""
    requests = read_table(spark, data_dir, "score_requests")
    return profiles.request_feature_drift(read_students(spark, data_dir), requests)
