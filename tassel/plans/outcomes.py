"""Models that distinguish dropouts from students who are still enrolled."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array, name_at
from tassel.functions.labels import binary_label
from tassel.functions.numbers import all_finite
from tassel.models import classifiers
from tassel.models.coefficients import coefficient_table, score_with_coefficients
from tassel.models.encoding import TargetEncoding, fill_missing_numbers
from tassel.operators.features import train_test_split
from tassel.operators.partitioning import repartition_deterministically
from tassel.operators.summaries import value_counts
from tassel.operators.tables import drop_incomplete, filter_class
from tassel.plans.logistic_studies import RIDGE_PENALTY
from tassel.schema import (
    DROPOUT,
    ENROLLED,
    FEATURES,
    MEASURES,
    OUTCOMES,
    RESOLVED_OUTCOMES,
    NOMINAL_CODES,
)

# Features available at enrollment time.
ENTRY_FEATURES = ("age", "admission_grade")


def is_entry_example() -> Column:
    """Return whether a student has finite entry features and one of the three outcomes."""
    return all_finite(ENTRY_FEATURES) & F.col("target").isin(*OUTCOMES).eqNullSafe(True)


def fit_entry_softmax(examples: DataFrame) -> PipelineModel:
    """Fit a softmax regression of the outcome on ENTRY_FEATURES, using the training split.

    The first stage indexes outcomes by descending frequency, breaking ties alphabetically, so a
    saved model includes its label-to-outcome mapping.
    """
    # Safe to collect: there are at most three rows.
    counts = dict(
        value_counts(filter_class(examples, "target", *OUTCOMES), "target").collect()
    )
    labels = sorted(counts, key=lambda outcome: (-counts[outcome], outcome))
    indexer = StringIndexerModel.from_labels(
        labels, "target", "label", handleInvalid="keep"
    )
    train, _ = train_test_split(indexer.transform(examples), key="student_id")
    train = classifiers.with_label_metadata(train, len(labels))
    softmax = classifiers.fit_multinomial_logistic(train, ENTRY_FEATURES)
    return PipelineModel([indexer, *softmax.stages])


def predict_outcome_probabilities(
    model: PipelineModel, requests: DataFrame
) -> DataFrame:
    """Predict each request's outcome and class probabilities with a ``fit_entry_softmax`` model.

    Requests are deduplicated and need only the entry features. An outcome unseen in training has
    probability 0.
    """
    indexer, *scoring_stages = model.stages
    if not isinstance(indexer, StringIndexerModel):
        raise ValueError(
            "The model does not name its outcomes; it is not a model of all three"
        )
    valid = requests.where(all_finite(ENTRY_FEATURES)).select(
        "request_id", *ENTRY_FEATURES
    )
    scored = classifiers.score(
        PipelineModel(scoring_stages), valid.dropDuplicates(["request_id"])
    )
    probabilities = F.col("probability")
    by_outcome = {
        outcome: probabilities[label] for label, outcome in enumerate(indexer.labels)
    }
    predicted_index = F.array_position(probabilities, F.array_max(probabilities)) - 1
    return scored.select(
        *valid.columns,
        name_at(predicted_index, indexer.labels).alias("predicted_outcome"),
        *[
            by_outcome.get(name, F.lit(0.0)).alias(f"p_{name.lower()}")
            for name in OUTCOMES
        ],
    )


def enrolled_dropout_risk(students: DataFrame) -> DataFrame:
    """Predict each enrolled student's dropout probability, training on dropouts and graduates.

    Students with a missing feature are kept, with a null risk.
    """
    resolved = drop_incomplete(
        filter_class(students, "target", *RESOLVED_OUTCOMES), FEATURES
    )
    model = classifiers.fit_binary_logistic(
        resolved.select(*FEATURES, binary_label("target", DROPOUT).alias("label")),
        FEATURES,
        max_iter=100,
        reg=RIDGE_PENALTY,
        l1_ratio=0.0,
    )
    coefficients = coefficient_table(students.sparkSession, model, "dropout_risk")
    scored = score_with_coefficients(
        filter_class(students, "target", ENROLLED), coefficients, FEATURES
    )
    risk = F.col("probability")
    return scored.select(
        "student_id",
        "school_id",
        risk.alias("dropout_risk"),
        (risk > 0.5).alias("at_risk"),
    )


def outcome_forest_all_features(students: DataFrame) -> DataFrame:
    """Predict outcome probabilities for the test split with a random forest on all features.

    Each node considers half of the features. With the usual square-root strategy, most nodes
    would sample none of the few informative ones.
    """
    num_classes = len(OUTCOMES)
    label = F.array_position(constant_array(OUTCOMES, "string"), F.col("target")) - 1.0
    labeled_students = filter_class(students, "target", *OUTCOMES).select(
        "student_id", "target", *MEASURES
    )
    numeric_cols = [name for name in MEASURES if name not in NOMINAL_CODES]
    examples = fill_missing_numbers(labeled_students, numeric_cols).withColumn(
        "label", label
    )
    encoder = TargetEncoding(
        train_test_split(examples, key="student_id")[0], NOMINAL_CODES, num_classes
    )
    encoded = repartition_deterministically(
        encoder.apply(examples), "student_id", students.count()
    )
    train, test = train_test_split(encoded, key="student_id")
    forest = classifiers.fit_random_forest(
        train,
        [*numeric_cols, *encoder.features],
        classes=num_classes,
        features_per_node="0.5",
    )
    probabilities = F.col("probability")
    predicted_index = F.array_position(probabilities, F.array_max(probabilities)) - 1
    return classifiers.score(forest, test).select(
        "student_id",
        "target",
        name_at(predicted_index, OUTCOMES).alias("prediction"),
        *[
            probabilities[index].alias(f"p_{outcome.lower()}")
            for index, outcome in enumerate(OUTCOMES)
        ],
    )
