"""Broadcast, repartitioning and skew handling based on measured data sizes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tassel.functions.columns import as_column, as_columns
from tassel.functions.numbers import row_sum
from tassel.runtime import checkpoint_eagerly

MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum number of rows from one group that a single task should sort or hold in memory.
MAX_GROUP_ROWS = 250_000
MAX_SLICES = 100_000
MAX_REPARTITION_FACTOR = 8

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_DETERMINISTIC_PARTITION_ROWS = 1_000_000
_MIN_DETERMINISTIC_PARTITIONS = 8


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or cached table if its estimated size fits ``max_bytes``.

    Larger tables are returned unchanged and use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    text_bytes = row_sum(
        F.coalesce(F.octet_length(as_column(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = text_bytes + (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small scan to increase parallelism before expensive per-row work.

    A scan that already has enough partitions is returned unchanged to avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if not 0 < 2 * num_partitions <= parallelism:
        return df
    return df.repartition(
        min(parallelism, MAX_REPARTITION_FACTOR * num_partitions), *as_columns(keys)
    )


def repartition_deterministically(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition and sort by a unique key, then checkpoint. ``rows`` is the approximate row count.

    Random forests sample by partition and row position. A deterministic layout makes training
    reproducible regardless of input file layout or cluster size.
    """
    num_partitions = (
        _MIN_DETERMINISTIC_PARTITIONS + rows // _DETERMINISTIC_PARTITION_ROWS
    )
    return checkpoint_eagerly(
        df.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def materialize_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a summary and, if it fits in one task, coalesce it so sorting needs no shuffle."""
    checkpointed = checkpoint_eagerly(df)
    return (
        checkpointed.coalesce(1)
        if checkpointed.count() <= MAX_GROUP_ROWS
        else checkpointed
    )


@dataclass(frozen=True)
class GroupSplit:
    """A DataFrame split into groups that fit in a single task and oversized groups."""

    small: DataFrame
    large: DataFrame | None = None
    large_groups: int = 0
    # Number of tasks needed to process the large groups.
    slices: int = 0


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_group_rows: int = MAX_GROUP_ROWS
) -> GroupSplit:
    """Separate groups with more than ``max_group_rows`` rows from the rest.

    ``df`` is rescanned for each side of the split, so it should be materialized or a plain scan.
    """
    # Struct equality treats null fields as equal, which makes the join key null-safe.
    group_key = F.struct(*as_columns(keys))
    group_sizes = df.groupBy(*as_columns(keys)).agg(F.count("*").alias("_rows"))
    oversized = checkpoint_eagerly(
        group_sizes.where(F.col("_rows") > max_group_rows).select(
            group_key.alias("_group"), "_rows"
        )
    )
    if oversized.isEmpty():
        return GroupSplit(df)
    large_group_count, large_row_count = oversized.agg(
        F.count("*"), F.sum("_rows")
    ).first()
    oversized = broadcast_if_small(oversized)
    join_condition = group_key == F.col("_group")
    return GroupSplit(
        small=df.join(oversized, join_condition, "left_anti"),
        large=df.join(oversized, join_condition, "left_semi"),
        large_groups=large_group_count,
        slices=min(large_row_count // max_group_rows + 1, MAX_SLICES),
    )
