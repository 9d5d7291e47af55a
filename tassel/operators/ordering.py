"""Skew-tolerant window operations for groups of any size.

A window function sends each group to one task. Here that happens only for groups whose row count
is within a limit. Larger groups are range-partitioned into consecutive slices; the window runs
within each slice, and one summary row per slice propagates the result across slice boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_columns, constant_array
from tassel.operators.partitioning import MAX_GROUP_ROWS, GroupSplit, split_large_groups
from tassel.runtime import checkpoint_eagerly

# Spark pads part file numbers to five digits, so file names sort correctly up to this many files.
MAX_ORDERED_FILES = 100_000
# Number of scan tasks that send a group's top rows to the same merge task.
TOP_K_FAN_IN = 1024
# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add each group's ``running_total`` (including this row) and ``group_total`` of ``weight``.

    ``order_by`` must be unique within each group. ``df`` is materialized once, at call time.
    """

    def with_totals(
        input_df: DataFrame, window: WindowSpec, value: Column
    ) -> DataFrame:
        cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                "running_total": F.sum(value).over(cumulative),
                "group_total": F.sum(value).over(unbounded),
            }
        )

    groups = _materialize_and_split_groups(df, keys, max_group_rows)
    small_df = with_totals(groups.small, _window(keys, order_by), weight)
    if groups.large is None:
        return small_df

    sliced_df = _slices(groups, keys, order_by)
    slice_weights = sliced_df.groupBy("_slice").agg(F.sum(weight).alias("_weight"))
    offsets_df = with_totals(
        slice_weights, _slice_summary_window(), F.col("_weight")
    ).select(
        "_slice",
        (F.col("running_total") - F.col("_weight")).alias("_carried"),
        "group_total",
    )
    large_df = (
        with_totals(sliced_df, _window(["_slice"], order_by), weight)
        .drop("group_total")
        .join(offsets_df, "_slice")
        .withColumn("running_total", F.col("running_total") + F.col("_carried"))
    )
    return small_df.unionByName(large_df.drop("_slice", "_carried"))


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    ranked_df = with_running_total(df, keys, order_by, F.lit(1), max_group_rows)
    return ranked_df.withColumnRenamed("running_total", name).drop("group_total")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` lagged by one row; null for a group's first row.

    ``order_by`` must be unique within each group. ``df`` is materialized once, at call time.
    """
    row_struct = F.struct(*as_columns(columns))
    groups = _materialize_and_split_groups(df, keys, max_group_rows)
    small_df = groups.small.withColumn(
        "previous", F.lag(row_struct).over(_window(keys, order_by))
    )
    if groups.large is None:
        return small_df

    sliced_df = _slices(groups, keys, order_by)
    boundary_df = (
        sliced_df.groupBy("_slice")
        .agg(F.max_by(row_struct, F.struct(*as_columns(order_by))).alias("_last"))
        .select(
            "_slice", F.lag("_last").over(_slice_summary_window()).alias("_carried")
        )
    )
    large_df = (
        sliced_df.withColumn(
            "previous", F.lag(row_struct).over(_window(["_slice"], order_by))
        )
        .join(boundary_df, "_slice")
        .withColumn("previous", F.coalesce("previous", "_carried"))
    )
    return small_df.unionByName(large_df.drop("_slice", "_carried"))


def sorted_with_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally and add a 1-based ``position``, using a single range shuffle.

    Each partition numbers its own rows; only the partition row counts are collected. Writing the
    result as is produces files whose names follow the sort order.
    """
    order_by = as_columns(order_by)
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    ):
        sorted_df = df.repartitionByRange(
            MAX_ORDERED_FILES, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    # Range boundaries are sampled, so checkpoint the row IDs to keep them stable across both reads.
    indexed_df = checkpoint_eagerly(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_row", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(idx, 0) for idx in range(max(sizes, default=0))), initial=1
    )
    position = (
        constant_array(list(offsets), "bigint")[partition_id]
        + F.col("_row") % 2**_ROW_BITS
    )
    return indexed_df.withColumn("position", position).drop("_row")


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "rank",
    fan_in: int = TOP_K_FAN_IN,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the column ``name``.

    Spark keeps only ``k`` rows per group in each scan task. These are merged in two stages, so
    even a group spread over a million tasks does not overload a single reducer.
    """

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        ranked_df = input_df.withColumn(
            name, F.row_number().over(_window(group_keys, order_by))
        )
        return ranked_df.where(F.col(name) <= k)

    salted_df = df.withColumn("_bundle", F.floor(F.spark_partition_id() / fan_in))
    return limit_per_group(
        limit_per_group(salted_df, [*keys, "_bundle"]).drop("_bundle"), keys
    )


def _materialize_and_split_groups(
    df: DataFrame, keys: Sequence[str], max_group_rows: int
) -> GroupSplit:
    checkpointed_df = checkpoint_eagerly(df)
    # Most inputs are summaries that fit in one task, and a total count is cheaper than group counts.
    if checkpointed_df.count() <= max_group_rows:
        return GroupSplit(checkpointed_df)
    return split_large_groups(checkpointed_df, keys, max_group_rows)


def _window(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> WindowSpec:
    return Window.partitionBy(*as_columns(keys)).orderBy(*as_columns(order_by))


def _slices(
    groups: GroupSplit, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition the large groups and add ``_slice``; checkpoint to keep boundaries stable."""
    partitioned_df = groups.large.repartitionByRange(
        groups.slices, *as_columns([*keys, *order_by])
    )
    group_key = F.struct(*as_columns(keys)).alias("group")
    partition_id = F.spark_partition_id().alias("number")
    return checkpoint_eagerly(
        partitioned_df.withColumn("_slice", F.struct(group_key, partition_id))
    )


def _slice_summary_window() -> WindowSpec:
    """Return a window over each group's slice summaries, at most MAX_SLICES rows per group."""
    return Window.partitionBy("_slice.group").orderBy("_slice.number")
