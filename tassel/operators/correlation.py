"""Pearson correlation for every pair of columns in a single scan.

Tasks compute partial moments for each pair, and Spark merges them. Merged moments have the same
schema, so they can be stored and updated incrementally as more rows arrive.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tassel.functions.columns import as_column, double_array, name_at
from tassel.functions.numbers import correlation_from_sums, finite_or_null, ratio
from tassel.kernels.comoments import MOMENTS, task_moments
from tassel.operators.tables import select_numeric

MOMENTS_SCHEMA = (
    "segment bigint, pair_no int, pair_count bigint, mean1 double, mean2 double, "
    "squares1 double, squares2 double, cross double, unit1 double, unit2 double"
)

MissingValues = Literal["zero", "pairwise"]


def correlation_pairs(
    df: DataFrame, columns: Sequence[str] | None = None, nulls: MissingValues = "zero"
) -> DataFrame:
    """Return ``feature1``, ``feature2`` and ``correlation`` for each unordered pair of columns.

    ``columns`` defaults to the numeric columns. Null and non-finite values are treated as zero,
    or dropped per pair with ``nulls="pairwise"``. A constant column has a null correlation.
    """
    columns = select_numeric(df).columns if columns is None else columns
    pairs = correlations_from_moments(pair_moments(df, columns, nulls), columns)
    return pairs.select("feature1", "feature2", "correlation")


def pair_moments(
    df: DataFrame,
    columns: Sequence[str],
    nulls: MissingValues = "zero",
    segment: Column | None = None,
) -> DataFrame:
    """Compute one row of moments per column pair, grouped by the integer ``segment`` if given."""
    if nulls not in ("zero", "pairwise"):
        raise ValueError(f"nulls must be 'zero' or 'pairwise', not {nulls!r}")
    values = [
        (
            F.coalesce(finite_or_null(name), F.lit(0))
            if nulls == "zero"
            else as_column(name)
        )
        for name in columns
    ]
    segment_col = F.lit(0) if segment is None else segment
    values_df = df.select(
        segment_col.alias("segment"), double_array(values).alias("values")
    )
    partials = values_df.mapInArrow(task_moments, MOMENTS_SCHEMA)
    if segment is None:
        partials = partials.unionByName(_empty_moments(df, comb(len(columns), 2)))
    return merge_moments(partials)


def array_pair_moments(rows: DataFrame) -> DataFrame:
    """Compute ``pair_moments`` for the ``values`` array, whose length may vary by ``segment``."""
    return merge_moments(rows.mapInArrow(task_moments, MOMENTS_SCHEMA))


def merge_moments(parts: DataFrame) -> DataFrame:
    """Merge partial moments computed over disjoint sets of rows.

    Means are centered on the mean of the largest partial, which keeps the merge numerically stable
    and the sums of a constant column exactly zero. Each pair has one partial per non-empty task.
    """
    pair_window = Window.partitionBy("segment", "pair_no")
    count = F.col("pair_count")
    total = F.greatest(F.sum(count), F.lit(1))
    delta1 = F.col("mean1") - F.col("origin1")
    delta2 = F.col("mean2") - F.col("origin2")

    def merge_correction(dx: Column, dy: Column) -> Column:
        return F.sum(count * dx * dy) - F.sum(count * dx) * F.sum(count * dy) / total

    scales = {name: F.max(name).over(pair_window) for name in ("unit1", "unit2")}
    ratio1, ratio2 = (
        F.coalesce(ratio(name, scale), F.lit(1.0)) for name, scale in scales.items()
    )
    factors = dict(
        zip(
            MOMENTS[1:],
            [ratio1, ratio2, ratio1 * ratio1, ratio2 * ratio2, ratio1 * ratio2],
        )
    )
    rescaled_cols = {
        name: F.col(name) * factor for name, factor in factors.items()
    } | scales
    reference_means = {
        f"origin{i}": F.max_by(f"mean{i}", count).over(pair_window) for i in (1, 2)
    }
    return (
        parts.withColumns(rescaled_cols)
        .withColumns(reference_means)
        .groupBy("segment", "pair_no")
        .agg(
            F.sum(count).alias("pair_count"),
            (F.first("origin1") + F.sum(count * delta1) / total).alias("mean1"),
            (F.first("origin2") + F.sum(count * delta2) / total).alias("mean2"),
            (F.sum("squares1") + merge_correction(delta1, delta1)).alias("squares1"),
            (F.sum("squares2") + merge_correction(delta2, delta2)).alias("squares2"),
            (F.sum("cross") + merge_correction(delta1, delta2)).alias("cross"),
            *[F.first(name).alias(name) for name in scales],
        )
    )


def correlations_from_moments(moments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each pair's ``correlation`` from merged moments and add its column names."""
    pairs = list(combinations(columns, 2))
    return moments.select(
        "segment",
        name_at("pair_no", [first for first, _ in pairs]).alias("feature1"),
        name_at("pair_no", [second for _, second in pairs]).alias("feature2"),
        "pair_count",
        correlation_from_sums(
            F.col("cross"), F.col("squares1"), F.col("squares2")
        ).alias("correlation"),
    )


def _empty_moments(df: DataFrame, num_pairs: int) -> DataFrame:
    """Return all-zero moments so that every pair appears even when the input is empty."""
    return df.sparkSession.range(0, num_pairs, numPartitions=1).select(
        F.col("id").cast("int").alias("pair_no"),
        *[F.lit(0).alias(name) for name in ("segment", *MOMENTS)],
    )
