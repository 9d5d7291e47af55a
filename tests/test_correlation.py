"""Tests for correlations from mergeable moments, including inputs where naive sums are unstable."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tassel.kernels import comoments
from tassel.operators.correlation import (
    correlation_pairs,
    correlations_from_moments,
    merge_moments,
    pair_moments,
)
from tassel.runtime import create_local_df
from tests.support.compare import assert_same_rows

CELL_VALUES = st.sampled_from([math.nan, math.inf, 0.0, 0.1, 0.1, 0.3, -7.0, 1e15])


def correlation(spark, rows, nulls):
    df = create_local_df(spark, rows, "x double, y double").repartition(3)
    return correlation_pairs(df, nulls=nulls).first().correlation


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    arrays(
        float, st.tuples(st.integers(2, 4), st.integers(1, 12)), elements=CELL_VALUES
    )
)
def test_block_moments_match_two_pass_reference(values):
    with np.errstate(over="ignore", invalid="ignore"):
        actual = comoments.pair_moments(values).T
    for moments, pair in zip(actual, combinations(values, 2)):
        count, mean1, _, sum_sq1, sum_sq2, comoment, scale1, _ = moments
        x, y = np.array(pair)[:, np.isfinite(pair).all(axis=0)]
        assert count == len(x)
        if not count:
            continue
        assert mean1 * scale1 == pytest.approx(x.mean())
        assert (sum_sq1 == 0, sum_sq2 == 0) == (np.ptp(x) == 0, np.ptp(y) == 0)
        if sum_sq1 and sum_sq2:
            assert comoment / math.sqrt(sum_sq1 * sum_sq2) == pytest.approx(
                np.corrcoef(x, y)[0, 1]
            )


def test_nulls_are_zero_filled_or_dropped_pairwise(spark):
    rows = [(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 9.0)]
    assert correlation(spark, rows, "zero") == pytest.approx(-0.166091, abs=1e-6)
    assert correlation(spark, rows, "pairwise") == pytest.approx(0.993399, abs=1e-6)
    with pytest.raises(ValueError, match="nulls must be"):
        correlation(spark, rows, "drop")


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0)], [(0.1, float(y)) for y in range(100)]]
)
def test_correlation_is_null_without_variance(spark, rows):
    assert correlation(spark, [(5.0, None), *rows], "pairwise") is None


def test_large_offset_does_not_lose_precision(spark):
    x, noise = np.random.default_rng(0).integers(0, 10, size=(2, 500))
    rows = list(zip((x + 1e9).tolist(), (x + noise - 1e9).tolist()))
    assert correlation(spark, rows, "zero") == pytest.approx(
        np.corrcoef(x, x + noise)[0, 1], 1e-8
    )


def test_single_column_returns_no_pairs(spark):
    assert correlation_pairs(
        create_local_df(spark, [(1.0,), (2.0,)], "x double")
    ).isEmpty()


def test_merged_partial_moments_match_full_dataset_correlations(spark):
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "id % 7 a", "sqrt(id) b", "id c"
    )
    head_moments, tail_moments = (
        pair_moments(df.where(predicate), df.columns)
        for predicate in ("c < 9", "c >= 9")
    )
    merged = correlations_from_moments(
        merge_moments(head_moments.union(tail_moments)), df.columns
    )
    corr_matrix = df.toPandas().corr()
    expected = [
        (x, y, 120_000, float(corr_matrix[x][y])) for x, y in combinations("abc", 2)
    ]
    assert_same_rows(merged.drop("segment").collect(), expected)
