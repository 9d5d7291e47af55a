"""Jobs that train, save and evaluate models on student files.

Each job's output directory contains ``model``, the ``unusable_records`` that lack required
values, and ``summary.json`` with record counts and test metrics.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.functions.numbers import all_finite
from tassel.jobs.load import MALFORMED, Delivery, load_student_files
from tassel.models.classifiers import save_model, score, score_binary
from tassel.models.coefficients import coefficient_table
from tassel.models.trees import node_table
from tassel.operators.features import bucket_name, train_test_split
from tassel.operators.metrics import evaluate
from tassel.plans.graduation import (
    CLASSIFIERS,
    build_graduation_examples,
    get_test_rows,
)
from tassel.plans.outcomes import ENTRY_FEATURES, fit_entry_softmax, is_entry_example
from tassel.runtime import run_concurrently
from tassel.schema import FEATURES, OUTCOMES
from tassel.sources import folders
from tassel.sources.lines import RECORD
from tassel.sources.sinks import write_json, write_table

MODEL_COLUMNS = ("student_id", *FEATURES, "target")
SUMMARY_FILE = "summary.json"
# Export function for each classifier that supports a portable format.
MODEL_EXPORTERS = {
    "logistic": coefficient_table,
    "tree": node_table,
    "forest": node_table,
}


@dataclass(frozen=True)
class TrainingRun:
    """The scored records and summary produced by a training job."""

    scored: DataFrame
    summary: dict


def run_graduation_training(
    spark: SparkSession, input_path: str, output_path: str, classifier: str
) -> TrainingRun:
    """Load student files, then train, save and evaluate one of the graduation CLASSIFIERS."""
    delivery = load_student_files(spark, input_path, output_path, MODEL_COLUMNS)
    return train_graduation_model(delivery, output_path, classifier)


def run_softmax_training(
    spark: SparkSession, input_path: str, output_path: str
) -> TrainingRun:
    """Load student files, then train, save and evaluate the three-class outcome model."""
    delivery = load_student_files(spark, input_path, output_path, MODEL_COLUMNS)
    return train_outcome_softmax(delivery, output_path)


def run_model_export(
    spark: SparkSession, input_path: str, output_path: str, classifier: str = "logistic"
) -> DataFrame:
    """Load student files, train a graduation model, and write it to ``export`` as plain JSON.

    The export names its input columns and applies to their raw values. It is a coefficient table
    for logistic regression and a node table for the decision tree and random forest.
    """
    delivery = load_student_files(spark, input_path, output_path, MODEL_COLUMNS)
    examples = build_graduation_examples(delivery.records)
    model, counts = _fit_on_usable_records(
        delivery,
        all_finite(FEATURES),
        lambda: CLASSIFIERS[classifier](examples),
        output_path,
    )
    model_table = MODEL_EXPORTERS[classifier](spark, model, f"graduation_{classifier}")
    # Model size does not grow with the data, so a single output file is safe.
    exported = write_json(model_table.coalesce(1), f"{output_path}/export")
    folders.write_document(spark, f"{output_path}/{SUMMARY_FILE}", counts)
    return exported


def train_graduation_model(
    delivery: Delivery, output_path: str, classifier: str
) -> TrainingRun:
    """Train on a loaded delivery and score all usable records, flagged with ``is_test``."""
    examples = build_graduation_examples(delivery.records)
    model, counts = _fit_on_usable_records(
        delivery,
        all_finite(FEATURES),
        lambda: CLASSIFIERS[classifier](examples),
        output_path,
    )
    scored = score_binary(model, examples)
    bucket_cols = [
        name for name in map(bucket_name, FEATURES) if name in scored.columns
    ]
    scored = scored.select(
        "student_id",
        *FEATURES,
        "is_test",
        "label",
        *[F.col(name).cast("int") for name in bucket_cols],
        "prediction",
        "probability",
    )
    return TrainingRun(
        scored, _save_and_evaluate(model, get_test_rows(scored), counts, output_path)
    )


def train_outcome_softmax(delivery: Delivery, output_path: str) -> TrainingRun:
    """Train on a loaded delivery and score the test split, with one ``p<label>`` per outcome."""
    examples = delivery.records.where(is_entry_example())
    examples = examples.select("student_id", *ENTRY_FEATURES, "target")
    model, counts = _fit_on_usable_records(
        delivery, is_entry_example(), lambda: fit_entry_softmax(examples), output_path
    )
    _, test = train_test_split(examples, key="student_id")
    probabilities = [
        F.coalesce(F.get("probability", label), F.lit(0.0)).alias(f"p{label}")
        for label in range(len(OUTCOMES))
    ]
    scored = score(model, test).select(
        *examples.columns, "label", "prediction", *probabilities
    )
    counts["labels"] = model.stages[0].labels
    return TrainingRun(scored, _save_and_evaluate(model, scored, counts, output_path))


def _fit_on_usable_records(
    delivery: Delivery,
    is_usable: Column,
    fit: Callable[[], PipelineModel],
    output_path: str,
) -> tuple[PipelineModel, dict]:
    """Fit a model while concurrently quarantining and counting unusable records."""

    def quarantine_records() -> int:
        unusable_records = delivery.records.where(~is_usable)
        return write_table(unusable_records, f"{output_path}/unusable_records").count()

    model, num_unusable = run_concurrently(
        delivery.records.sparkSession, [fit, quarantine_records]
    )
    return model, {
        "used_records": delivery.counts[RECORD] - num_unusable,
        "unusable_records": num_unusable,
        "malformed_lines": delivery.counts[MALFORMED],
    }


def _save_and_evaluate(
    model: PipelineModel, test: DataFrame, counts: dict, output_path: str
) -> dict:
    spark = test.sparkSession
    metrics_row, _ = run_concurrently(
        spark, [evaluate(test).first, lambda: save_model(model, f"{output_path}/model")]
    )
    metrics = metrics_row.asDict()
    summary = counts | {"test_rows": metrics.pop("pairs")} | metrics
    folders.write_document(spark, f"{output_path}/{SUMMARY_FILE}", summary)
    return summary
