"""Separate jobs for training self-contained models and scoring requests with them."""

from pyspark.sql import DataFrame, SparkSession

from tassel.models.classifiers import (
    fit_naive_bayes,
    load_model,
    save_model,
    score_binary,
)
from tassel.plans.graduation import build_graduation_examples, get_train_rows
from tassel.plans.outcomes import predict_outcome_probabilities
from tassel.plans.scoring import get_scorable_requests
from tassel.schema import FEATURES
from tassel.sources.sinks import write_table
from tassel.sources.tables import read_with_schema


def run_request_model_training(
    spark: SparkSession, input_path: str, output_path: str
) -> str:
    """Fit bucket boundaries and naive Bayes on the students' training split; return the model path.

    The boundaries also come from training rows only, so test data never leaks into the model.
    """
    examples = build_graduation_examples(
        read_with_schema(spark, input_path, "students")
    )
    model_path = f"{output_path}/model"
    save_model(fit_naive_bayes(get_train_rows(examples), FEATURES), model_path)
    return model_path


def run_request_scoring(
    spark: SparkSession, input_path: str, output_path: str, model_path: str
) -> DataFrame:
    """Score each complete request once with any saved graduation model and write ``scores``."""
    requests = get_scorable_requests(
        read_with_schema(spark, input_path, "score_requests")
    )
    scores = score_binary(load_model(model_path), requests)
    return write_table(
        scores.select("request_id", "probability", "prediction"),
        f"{output_path}/scores",
    )


def run_outcome_scoring(
    spark: SparkSession, input_path: str, output_path: str, model_path: str
) -> DataFrame:
    """Write each request's three outcome probabilities from a saved model to ``scores``."""
    scores = predict_outcome_probabilities(
        load_model(model_path), read_with_schema(spark, input_path, "score_requests")
    )
    return write_table(scores, f"{output_path}/scores")
