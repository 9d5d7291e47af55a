"""Evaluation metrics for predicted probabilities.

Inputs have a double ``chance`` from 0 to 1 and a boolean ``positive``. Metrics are grouped by
``keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.numbers import ratio
from tassel.operators.metrics import with_binary_metrics
from tassel.operators.ordering import with_running_total
from tassel.operators.partitioning import MAX_GROUP_ROWS

CALIBRATION_BANDS = 10


def roc_auc(
    scored_df: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting as half, and the Brier score.

    Avoids a pairwise join by multiplying the positives at each probability by the running total
    of negatives below it.
    """
    prob, positives, negatives = map(F.col, ("chance", "positives", "negatives"))
    label_counts = _count_labels(scored_df, keys, prob)
    cumulative_df = with_running_total(
        label_counts, keys, ["chance"], negatives, max_group_rows
    )
    u_statistic = F.sum(positives * (F.col("running_total") - negatives / 2))
    squared_error = F.sum(positives * (1 - prob) * (1 - prob) + negatives * prob * prob)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(positives).alias("positives"),
        F.sum(negatives).alias("negatives"),
        ratio(u_statistic, F.sum(positives).cast("double") * F.sum(negatives)).alias(
            "auc"
        ),
        ratio(squared_error, F.sum(positives + negatives)).alias("brier"),
    )


def threshold_sweep(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics at thresholds of 0%, 1%, ... 100%.

    A probability strictly above the threshold is predicted positive. Rows are pre-aggregated by
    the number of thresholds they exceed, so only the counts are exploded.
    """
    nearest = _round_to_step(100)
    num_exceeded = nearest + (F.col("chance") > nearest / 100.0).cast("int")
    predicted_positive = F.col("threshold_pct") < F.col("exceeded")

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    counts = (
        _count_labels(scored_df, keys, num_exceeded.alias("exceeded"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            sum_if(predicted_positive, "positives").alias("tp"),
            sum_if(predicted_positive, "negatives").alias("fp"),
            sum_if(~predicted_positive, "positives").alias("fn"),
            sum_if(~predicted_positive, "negatives").alias("tn"),
        )
    )
    return with_binary_metrics(counts)


def calibration_curve(
    scored_df: DataFrame, keys: Sequence[str], bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Compute ``mean_chance`` and ``positive_share`` per equal-width bin; 1 is in the last bin."""
    nearest = _round_to_step(bands)
    bin_idx = F.least(
        nearest - (F.col("chance") < nearest / bands).cast("int"), F.lit(bands - 1)
    )
    return scored_df.groupBy(*keys, bin_idx.alias("band")).agg(
        F.count("*").alias("pairs"),
        F.avg("chance").alias("mean_chance"),
        F.avg(F.col("positive").cast("int")).alias("positive_share"),
    )


def _round_to_step(steps: int) -> Column:
    """Return the index of the multiple of 1/steps nearest to ``chance``.

    Callers compare that multiple with the original probability. Flooring the scaled probability
    would put values such as 0.29 in the wrong bin, because 0.29 * 100 is slightly less than 29.
    """
    return F.rint(F.col("chance") * steps).cast("int")


def _count_labels(
    scored_df: DataFrame, keys: Sequence[str], group_col: Column
) -> DataFrame:
    return scored_df.groupBy(*keys, group_col).agg(
        F.count_if("positive").alias("positives"),
        F.count_if(~F.col("positive")).alias("negatives"),
    )
