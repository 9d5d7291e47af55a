"""Tests comparing evaluation metrics with MLlib's evaluator and brute-force pairwise counts."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tassel.operators import chances, metrics
from tassel.runtime import create_local_df

MLLIB_NAMES = {
    metrics.accuracy: "accuracy",
    metrics.weighted_precision: "weightedPrecision",
    metrics.weighted_recall: "weightedRecall",
    metrics.weighted_f1: "f1",
}
SCORED_SCHEMA = "model int, chance double, positive boolean"


def create_predictions_df(spark, confusion_counts):
    rows = [pair for pair, count in confusion_counts.items() for _ in range(count)]
    return create_local_df(spark, rows, "label double, prediction double")


@pytest.mark.parametrize("metric", MLLIB_NAMES)
def test_metrics_match_mllib_with_classes_missing_from_labels_or_predictions(
    spark, metric
):
    df = create_predictions_df(
        spark, {(0, 0): 9, (0, 1): 2, (1, 1): 4, (1, 3): 1, (2, 0): 3}
    )
    expected = MulticlassClassificationEvaluator(
        metricName=MLLIB_NAMES[metric]
    ).evaluate(df)
    assert metric(df).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize("counts", [(130, 3, 1179, 1752), (0, 0, 5, 7), (4, 0, 0, 0)])
def test_binary_metrics_match_multiclass_metrics(spark, counts):
    confusion_counts = dict(zip([(1, 1), (0, 1), (1, 0), (0, 0)], counts))
    multiclass_df = metrics.evaluate(create_predictions_df(spark, confusion_counts))
    confusion_df = create_local_df(spark, [counts], "tp int, fp int, fn int, tn int")
    binary_df = metrics.with_binary_metrics(confusion_df)
    assert binary_df.first()[4:] == pytest.approx(multiclass_df.first()[1:])


def test_metrics_are_null_for_empty_predictions(spark):
    assert metrics.evaluate(create_predictions_df(spark, {})).first() == (
        0,
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("max_group_rows", [10_000, 8])
def test_auc_equals_fraction_of_concordant_pairs(spark, max_group_rows):
    rng = random.Random(2)
    probabilities = [rng.randint(0, 60) / 60 for _ in range(400)]
    rows = [
        (1, probability, rng.random() < probability) for probability in probabilities
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for _, a, label_a in rows
        if label_a
        for _, b, label_b in rows
        if not label_b
    ]
    df = create_local_df(spark, [*rows, (2, 0.25, True)], SCORED_SCHEMA)
    two_class, single_class = sorted(
        chances.roc_auc(df, ["model"], max_group_rows).collect()
    )
    assert two_class.auc == pytest.approx(
        sum(pair_scores) / len(pair_scores), rel=1e-12
    )
    assert single_class == (2, 1, 0, None, 0.75**2)


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    df = create_local_df(
        spark, [(1, pct / 100, True) for pct in range(101)], SCORED_SCHEMA
    )
    sweep = chances.threshold_sweep(df, ["model"]).orderBy("threshold_pct").collect()
    assert [row.tp for row in sweep] == list(range(100, -1, -1))
    calibration_bins = (
        chances.calibration_curve(df, ["model"]).orderBy("band").collect()
    )
    assert [row.pairs for row in calibration_bins] == [10] * 9 + [11]
