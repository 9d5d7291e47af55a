"""Evaluation of forecasts from staff and legacy tools against actual student outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_column, name_at
from tassel.functions.numbers import ratio
from tassel.operators import chances
from tassel.operators.metrics import class_metrics, confusion_counts, weighted_metrics
from tassel.operators.partitioning import broadcast_if_small
from tassel.operators.quantiles import five_number_summary
from tassel.operators.tables import rename_columns, stack_columns
from tassel.plans.changes import first_resolved_outcomes
from tassel.runtime import checkpoint_eagerly
from tassel.schema import DROPOUT, ENROLLED, GRADUATE

COMPARED_ATTRIBUTES = ("gender", "scholarship", "marital_status")
SECONDS_PER_DAY = 86_400


def with_outcomes(
    forecasts: DataFrame,
    students: DataFrame,
    attributes: Sequence[str] = (),
    label: ColumnOrName = "target",
) -> DataFrame:
    """Add the student's known outcome as ``label``, dropping forecasts without one.

    This is a plain equi-join on a unique key, so adaptive query execution can split a skewed
    partition when one student has a large number of forecasts.
    """
    labeled_students = students.where(F.col("target").isNotNull())
    outcomes = labeled_students.select(
        "student_id", as_column(label).alias("label"), *attributes
    )
    return outcomes.join(forecasts, "student_id")


def join_predictions_to_labels(
    forecasts: DataFrame,
    students: DataFrame,
    attributes: Sequence[str] = (),
    label: ColumnOrName = "target",
    prediction: ColumnOrName = "predicted",
) -> DataFrame:
    """Return ``forecaster``, ``prediction`` and true ``label`` for each non-null prediction.

    ``label`` and ``prediction`` may be expressions, which are evaluated before any shuffle.
    """
    valid = forecasts.where(F.col("predicted").isNotNull())
    deduplicated = _deduplicate_forecasts(
        valid.withColumn("prediction", as_column(prediction)), "prediction"
    )
    return with_outcomes(deduplicated, students, attributes, label)


def join_probabilities_to_labels(
    forecasts: DataFrame, students: DataFrame
) -> DataFrame:
    """Return ``forecaster``, ``chance`` and a graduation flag for each probability in [0, 1]."""
    valid = forecasts.where(F.col("graduate_chance").between(0, 1))
    return with_outcomes(
        _deduplicate_forecasts(valid, "graduate_chance"), students
    ).select(
        "forecaster",
        F.col("graduate_chance").alias("chance"),
        (F.col("label") == GRADUATE).alias("positive"),
    )


def forecast_metrics(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each forecaster's accuracy and weighted precision, recall and F1."""
    return weighted_metrics(
        _confusion_by_forecaster(forecasts, students), ["forecaster"]
    )


def forecast_class_metrics(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each forecaster's per-class precision, recall and F1, which weighted metrics mask."""
    return class_metrics(_confusion_by_forecaster(forecasts, students), ["forecaster"])


def forecast_confusion_matrix(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each forecaster's confusion matrix, normalized by true outcome."""
    confusion = _confusion_by_forecaster(forecasts, students)
    totals = confusion.groupBy("forecaster", "label").agg(F.sum("pairs").alias("total"))
    normalized = confusion.join(totals, ["forecaster", "label"]).withColumn(
        "share_of_target", ratio("pairs", "total")
    )
    return rename_columns(
        normalized.drop("total"), {"label": "target", "prediction": "predicted"}
    )


def forecast_errors_by_group(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute accuracy and dropout false negative/positive rates per forecaster and subgroup."""
    confusion = _confusion_by_attributes(forecasts, students)
    is_correct = F.col("label") == F.col("prediction")
    is_dropout, predicted_dropout = (
        F.col(name) == _abbreviate_outcome(F.lit(DROPOUT))
        for name in ("label", "prediction")
    )

    def count_pairs(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("pairs")).otherwise(0))

    group_metrics = (
        stack_columns(
            confusion,
            COMPARED_ATTRIBUTES,
            ["forecaster", "label", "prediction", "pairs"],
        )
        .groupBy("forecaster", "column_no", "value")
        .agg(
            F.sum("pairs").alias("pairs"),
            ratio(count_pairs(is_correct), F.sum("pairs")).alias("accuracy"),
            ratio(
                count_pairs(is_dropout & ~predicted_dropout), count_pairs(is_dropout)
            ).alias("missed_dropout_share"),
            ratio(
                count_pairs(~is_dropout & predicted_dropout), count_pairs(~is_dropout)
            ).alias("false_alarm_share"),
        )
        .withColumn("column_no", name_at("column_no", COMPARED_ATTRIBUTES))
    )
    return rename_columns(group_metrics, {"column_no": "attribute", "value": "code"})


def forecast_roc_auc(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute the ROC AUC of each forecaster's graduation probabilities."""
    return chances.roc_auc(
        join_probabilities_to_labels(forecasts, students), ["forecaster"]
    )


def forecast_threshold_sweep(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each forecaster's errors, accuracy and weighted F1 at thresholds in 1% steps."""
    sweep = chances.threshold_sweep(
        join_probabilities_to_labels(forecasts, students), ["forecaster"]
    )
    return sweep.drop("weighted_precision", "weighted_recall")


def forecast_calibration(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute each forecaster's calibration curve for graduation, in bins of width 0.1."""
    curve = chances.calibration_curve(
        join_probabilities_to_labels(forecasts, students), ["forecaster"]
    )
    return curve.withColumnRenamed("positive_share", "graduate_share")


def _deduplicate_forecasts(forecasts: DataFrame, value_col: str) -> DataFrame:
    """Drop redelivered forecasts. They are exact copies, so tasks deduplicate map-side first."""
    return forecasts.select(
        "forecast_id", "student_id", "forecaster", value_col
    ).distinct()


def _confusion_by_forecaster(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    return confusion_counts(
        join_predictions_to_labels(forecasts, students), ["forecaster"]
    )


def _confusion_by_attributes(forecasts: DataFrame, students: DataFrame) -> DataFrame:
    """Compute confusion counts per forecaster and COMPARED_ATTRIBUTES, with abbreviated outcomes.

    Every column takes at least eight bytes in a shuffle, so a student's codes and outcome are
    packed into one short label for the join, such as "1,,4,D". The outcome comes last because it
    may contain commas.
    """
    codes = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in COMPARED_ATTRIBUTES
    ]
    label = F.concat_ws(",", *codes, _abbreviate_outcome("target"))
    prediction = _abbreviate_outcome("predicted")
    labeled = join_predictions_to_labels(
        forecasts, students, label=label, prediction=prediction
    )
    fields = F.split("label", ",", len(codes) + 1)
    attribute_cols = {
        name: F.nullif(fields[index], F.lit("")).cast(students.schema[name].dataType)
        for index, name in enumerate(COMPARED_ATTRIBUTES)
    }
    confusion = confusion_counts(labeled, ["forecaster"])
    return confusion.withColumns({**attribute_cols, "label": fields[len(codes)]})


def _abbreviate_outcome(outcome: ColumnOrName) -> Column:
    """Map the three outcomes to their initials, and prefix other values to avoid collisions."""
    outcome = as_column(outcome)
    return (
        F.when(outcome == DROPOUT, "D")
        .when(outcome == ENROLLED, "E")
        .when(outcome == GRADUATE, "G")
        .otherwise(F.concat(F.lit("="), outcome))
    )


def forecast_lead_time(
    forecasts: DataFrame, students: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute correct forecast counts and median lead days per forecaster and resolved outcome.

    Uses a forecaster's latest forecast strictly before the student dropped out or graduated.
    ``settled`` counts the resolved students, ``covered`` those with such a forecast, and
    ``foreseen`` those for whom it was correct.
    """
    resolved = checkpoint_eagerly(first_resolved_outcomes(students, changes))
    latest_prediction = F.max_by("predicted", F.struct("made_at", "forecast_id"))
    lead_seconds = (
        (F.max("settled_at") - F.max("made_at")).cast("decimal(20, 6)").cast("double")
    )
    lead_days = F.when(
        latest_prediction == F.col("outcome"), lead_seconds / SECONDS_PER_DAY
    )
    lead_times = (
        forecasts.where(F.isnotnull("predicted"))
        .join(broadcast_if_small(resolved), "student_id")
        .where(F.col("made_at") < F.col("settled_at"))
        # Group by a struct instead of the join key so that skewed join partitions can be split.
        .groupBy(F.struct("student_id"), "forecaster", "outcome")
        .agg(lead_days.alias("lead_days"))
    )
    # Safe to broadcast: there are only two resolved outcomes.
    totals = F.broadcast(resolved.groupBy("outcome").agg(F.count("*").alias("settled")))
    lead_time_stats = five_number_summary(
        lead_times, ["forecaster", "outcome"], ["lead_days"]
    )
    return lead_time_stats.join(totals, "outcome").select(
        "forecaster",
        "outcome",
        "settled",
        F.col("total_count").alias("covered"),
        F.col("value_count").alias("foreseen"),
        F.col("median").alias("median_lead_days"),
    )
