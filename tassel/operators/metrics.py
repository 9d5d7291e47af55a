"""Classification metrics, all derived from one table of confusion counts.

Inputs have ``label`` and ``prediction`` columns of any type. ``keys`` lists additional columns to
group the metrics by, such as the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.numbers import ratio, row_sum


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows, as ``pairs``, for each observed combination of label and prediction."""
    return predictions.groupBy(*keys, "label", "prediction").agg(
        F.count("*").alias("pairs")
    )


def class_metrics(confusion_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``outcome`` seen as a label or prediction."""
    pairs = F.col("pairs")
    zero = F.lit(0).cast("bigint")
    correct = F.when(F.col("label") == F.col("prediction"), pairs).otherwise(0)
    count_cols = ("true_count", "predicted_count", "correct")

    def pack_counts(class_col: str, *counts: Column) -> Column:
        fields = [count.alias(name) for count, name in zip(counts, count_cols)]
        return F.struct(F.col(class_col).alias("outcome"), *fields)

    class_counts = F.array(
        pack_counts("label", pairs, zero, correct),
        pack_counts("prediction", zero, pairs, zero),
    )
    return (
        confusion_df.select(*keys, F.inline(class_counts))
        .groupBy(*keys, "outcome")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumns(_class_scores(*map(F.col, count_cols)))
    )


def weighted_metrics(confusion_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``pairs``, ``accuracy``, and support-weighted precision, recall and F1."""
    total = F.sum("true_count")

    def weighted_avg(metric: str) -> Column:
        return ratio(F.sum(F.col("true_count") * F.col(metric)), total)

    accuracy_col = ratio(F.sum("correct"), total)
    return (
        class_metrics(confusion_df, keys)
        .groupBy(*keys)
        .agg(
            F.coalesce(total, F.lit(0)).alias("pairs"),
            accuracy_col.alias("accuracy"),
            weighted_avg("class_precision").alias("weighted_precision"),
            accuracy_col.alias("weighted_recall"),
            weighted_avg("class_f1").alias("weighted_f1"),
        )
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add the ``weighted_metrics`` scores, computed from ``tp``, ``fp``, ``fn`` and ``tn``."""
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    class_stats = [
        (support, _class_scores(support, predicted, correct))
        for support, predicted, correct in (
            (tp + fn, tp + fp, tp),
            (tn + fp, tn + fn, tn),
        )
    ]

    def weighted_avg(metric: str) -> Column:
        return ratio(
            row_sum(support * scores[metric] for support, scores in class_stats), total
        )

    return counts.withColumns(
        {
            "accuracy": ratio(tp + tn, total),
            "weighted_precision": weighted_avg("class_precision"),
            "weighted_recall": ratio(tp + tn, total),
            "weighted_f1": weighted_avg("class_f1"),
        }
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with accuracy and weighted precision, recall and F1, from a single scan."""
    return weighted_metrics(confusion_counts(predictions))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of correct predictions."""
    return evaluate(predictions).select("accuracy")


def weighted_precision(predictions: DataFrame) -> DataFrame:
    """Compute support-weighted precision; a class that is never predicted scores 0."""
    return evaluate(predictions).select("weighted_precision")


def weighted_recall(predictions: DataFrame) -> DataFrame:
    """Compute support-weighted recall, which equals accuracy."""
    return evaluate(predictions).select("weighted_recall")


def weighted_f1(predictions: DataFrame) -> DataFrame:
    """Compute the support-weighted average of the per-class F1 scores."""
    return evaluate(predictions).select("weighted_f1")


def _class_scores(
    support: Column, predicted: Column, correct: Column
) -> dict[str, Column]:
    scores = {
        "class_precision": ratio(correct, predicted),
        "class_recall": ratio(correct, support),
        "class_f1": ratio(2 * correct, support + predicted),
    }
    return {name: F.coalesce(score, F.lit(0.0)) for name, score in scores.items()}
