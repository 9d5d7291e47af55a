"""Tree aggregation for aggregates with large intermediate state, such as sketches.

A regular aggregation sends every scan task's partial state to one reducer per group. Here each
reducer receives at most FAN_IN states per group, for scans of up to FAN_IN ** 3 tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import as_column, as_columns

FAN_IN = 128


class MergeableAggregate(NamedTuple):
    """An aggregate expression over input rows and a function that merges its partial results."""

    of_rows: Column
    merge: Callable[[Column], Column]


def tree_aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Return one row per group, with one column per named aggregate."""
    keys = as_columns(keys)
    partial_exprs = [agg.of_rows.alias(name) for name, agg in aggregates.items()]
    merge_exprs = [
        agg.merge(as_column(name)).alias(name) for name, agg in aggregates.items()
    ]
    salted_df = df.withColumn("_bundle", F.floor(F.spark_partition_id() / FAN_IN))
    partial_df = salted_df.groupBy(*keys, "_bundle").agg(*partial_exprs)
    merged_df = partial_df.groupBy(*keys, F.floor(F.col("_bundle") / FAN_IN)).agg(
        *merge_exprs
    )
    return merged_df.groupBy(*keys).agg(*merge_exprs)
