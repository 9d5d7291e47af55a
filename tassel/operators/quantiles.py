"""Exact and approximate quantiles.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. The
exact operators here instead count each distinct value and look up the required ranks in the
cumulative counts, which are computed across multiple tasks for large groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import as_column, as_columns, name_at
from tassel.functions.numbers import finite_or_null
from tassel.operators.levels import MergeableAggregate, tree_aggregate
from tassel.operators.ordering import with_running_total
from tassel.operators.partitioning import MAX_GROUP_ROWS, split_large_groups
from tassel.operators.tables import select_columns, stack_numbers

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Allowed rank error of an approximate quantile, as a fraction of the value count. A KLL sketch of
# size k is within 2.3 / k ** 0.97 with 99% confidence, and almost always within three times that.
SKETCH_RELATIVE_ERROR = 0.00033


def five_number_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute exact box plot statistics per group and measure, interpolating quartiles linearly.

    ``total_count`` is the group's row count and ``value_count`` is its number of finite values.
    Groups with no finite values are kept, with null statistics.
    """
    return (
        _cumulative_value_counts(df, keys, measures, max_group_rows)
        .groupBy(*as_columns(keys), "column_no")
        .agg(
            name_at("column_no", measures).alias("measure"),
            F.sum("count").alias("total_count"),
            F.max("group_total").alias("value_count"),
            F.min("value").alias("min"),
            *[
                _interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max("value").alias("max"),
        )
        .drop("column_no")
    )


def five_number_summary_of_many(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute ``five_number_summary`` for high-cardinality keys where most groups are small.

    Values rarely repeat within a small group, so pre-aggregating them would only add a shuffle.
    Small groups use Spark's ``percentile`` directly instead.
    """
    groups = split_large_groups(
        select_columns(df, [*keys, *measures]), keys, max_group_rows
    )
    small_group_stats = _exact_box_plot_stats(
        groups.small.repartition(*as_columns(keys)), keys, measures
    )
    if groups.large is None:
        return small_group_stats
    return small_group_stats.unionByName(
        five_number_summary(groups.large, keys, measures, max_group_rows)
    )


def approx_five_number_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    relative_error: float = SKETCH_RELATIVE_ERROR,
) -> DataFrame:
    """Compute box plot statistics in one scan, with exact min/max and quartiles from a KLL sketch.

    Each quartile is an observed value in the group. Groups with no finite values are omitted.
    """
    stats = _sketch_quantiles(
        df, keys, measures, list(QUARTILES.values()), relative_error
    )
    quartiles = [
        F.col("cuts")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return stats.select(
        *as_columns(keys), "measure", "value_count", "min", *quartiles, "max"
    )


def quantile_cuts(
    df: DataFrame, columns: Sequence[str], buckets: int = 5, relative_error: float = 0.0
) -> dict[str, list[float]]:
    """Return ``buckets - 1`` equal-frequency cut points per column, including duplicates.

    For ``n`` finite values, cut ``i`` is the value at rank ``ceil(n * i / buckets)``. A positive
    ``relative_error`` approximates the cuts with a sketch. Columns with no values have no cuts.
    """
    cut_indices = range(1, buckets)
    if relative_error:
        approx_stats = _sketch_quantiles(
            df, [], columns, [i / buckets for i in cut_indices], relative_error
        )
        cuts_by_column = dict(approx_stats.select("measure", "cuts").collect())
        return {name: cuts_by_column.get(name, []) for name in columns}
    counts = _cumulative_value_counts(df, [], columns, MAX_GROUP_ROWS)
    scaled_rank = F.col("running_total") * buckets
    cuts = F.array(
        *[
            _min_value_where(scaled_rank >= F.col("group_total") * i)
            for i in cut_indices
        ]
    )
    cuts_by_column = dict(
        counts.where(F.col("value").isNotNull())
        .groupBy("column_no")
        .agg(cuts)
        .collect()
    )
    return {name: cuts_by_column.get(index, []) for index, name in enumerate(columns)}


def bucket_edges(
    df: DataFrame, columns: Sequence[str], buckets: int = 5, relative_error: float = 0.0
) -> dict[str, list[float]]:
    """Return deduplicated ``quantile_cuts`` per column. Ties yield fewer buckets than requested."""
    cuts = quantile_cuts(df, columns, buckets, relative_error)
    return {name: sorted(set(values)) for name, values in cuts.items()}


def _exact_box_plot_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the ``five_number_summary`` columns using Spark's built-in exact ``percentile``.

    These aggregates run outside whole-stage codegen, where one wide row is cheaper than unpivoting.
    """

    def build_stats_struct(name: str) -> Column:
        value = as_column(name)
        quartiles = F.percentile(value, list(QUARTILES.values()))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("total_count"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min"),
            *[
                quartiles[index].alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
            F.max(value).alias("max"),
        )

    return (
        df.withColumns({name: finite_or_null(name).cast("double") for name in measures})
        .groupBy(*as_columns(keys))
        .agg(F.array(*map(build_stats_struct, measures)).alias("_boxes"))
        .select(*as_columns(keys), F.inline("_boxes"))
    )


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_group_rows: int
) -> DataFrame:
    """Return each distinct value per group and column with its inclusive cumulative count."""
    group_keys = [*keys, "column_no"]
    counts = (
        stack_numbers(df, columns, keys)
        .groupBy(*as_columns(group_keys), "value")
        .count()
    )
    non_null_count = F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)
    return with_running_total(
        counts, group_keys, ["value"], non_null_count, max_group_rows
    )


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))


def _interpolate_quantile(probability: float) -> Column:
    position = (F.col("group_total") - 1) * probability
    lower = _min_value_where(F.col("running_total") > F.floor(position))
    upper = _min_value_where(F.col("running_total") > F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def _sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: list[float],
    relative_error: float,
) -> DataFrame:
    """Compute count, min, max and approximate ``cuts`` per group and measure with finite values."""
    k = math.ceil((2.3 / relative_error) ** (1 / 0.97))
    aggregates, stats_structs = {}, []
    for index, name in enumerate(measures):
        value = as_column(name)
        measure_aggregates = {
            "value_count": MergeableAggregate(F.count(value), F.sum),
            "min": MergeableAggregate(F.min(value), F.min),
            "max": MergeableAggregate(F.max(value), F.max),
            "sketch": MergeableAggregate(
                F.kll_sketch_agg_double(value, k),
                lambda sketch: F.kll_merge_agg_double(sketch, k),
            ),
        }
        aggregates |= {
            f"_{stat}{index}": aggregate
            for stat, aggregate in measure_aggregates.items()
        }
        fields = [F.col(f"_{stat}{index}").alias(stat) for stat in measure_aggregates]
        stats_structs.append(F.struct(F.lit(name).alias("measure"), *fields))
    values = df.withColumns(
        {name: finite_or_null(name).cast("double") for name in measures}
    )
    return (
        tree_aggregate(values, keys, aggregates)
        .select(*as_columns(keys), F.inline(F.array(*stats_structs)))
        .where(F.col("value_count") > 0)
        .withColumn(
            "cuts", F.kll_sketch_get_quantile_double("sketch", F.lit(probabilities))
        )
    )
