"""Grouped counts, percentages, rates and means.

Each is a single hash aggregation with partial aggregation before the shuffle, so even a heavily
skewed group shuffles only one row per task. Null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_column, as_columns, name_at
from tassel.functions.numbers import finite_or_null, overflow_safe, percent, row_sum


def grand_total(df: DataFrame, column: ColumnOrName) -> Column:
    """Return the sum of a column over all rows as a scalar subquery."""
    return df.agg(F.sum(as_column(column))).scalar()


def distinct_values(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct values, or value combinations, of the given columns."""
    return df.select(*as_columns(columns)).distinct()


def value_counts(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Count rows per distinct value of ``key``."""
    return df.groupBy(as_column(key)).count()


def cross_counts(df: DataFrame, key: ColumnOrName, outcome: ColumnOrName) -> DataFrame:
    """Count rows per observed combination of key and outcome."""
    return df.groupBy(as_column(key), as_column(outcome)).count()


def with_percentage(counts: DataFrame) -> DataFrame:
    """Add ``percentage``: each row's ``count`` as a percentage of the total."""
    return counts.withColumn(
        "percentage", percent("count", grand_total(counts, "count"))
    )


def class_distribution(df: DataFrame, key: ColumnOrName) -> DataFrame:
    """Compute the ``count`` and ``percentage`` of rows for each value of ``key``."""
    return with_percentage(value_counts(df, key))


def rate_by(
    df: DataFrame, keys: Sequence[ColumnOrName], event: Column, prefix: str = "dropout"
) -> DataFrame:
    """Compute ``total_count``, ``<prefix>_count`` and the percentage ``<prefix>_rate`` per group."""
    counts = df.groupBy(*as_columns(keys)).agg(
        F.count("*").alias("total_count"), F.count_if(event).alias(f"{prefix}_count")
    )
    return with_rate(counts, prefix)


def with_rate(counts: DataFrame, prefix: str = "dropout") -> DataFrame:
    """Add ``<prefix>_rate``: ``<prefix>_count`` as a percentage of ``total_count``."""
    return counts.withColumn(
        f"{prefix}_rate", percent(f"{prefix}_count", "total_count")
    )


def class_count_exprs(outcome: ColumnOrName, classes: Sequence[str]) -> list[Column]:
    """Build aggregates for ``total_count`` and per-class counts, aliased by lowercase class name."""
    class_counts = [
        F.count_if(as_column(outcome) == name).alias(name.lower()) for name in classes
    ]
    return [F.count("*").alias("total_count"), *class_counts]


def pivot_outcomes(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    outcome: ColumnOrName,
    classes: Sequence[str],
) -> DataFrame:
    """Count each class per group in its own column. Other outcomes only add to ``total_count``."""
    return df.groupBy(*as_columns(keys)).agg(*class_count_exprs(outcome, classes))


def resolved_rate_by(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    outcome: ColumnOrName,
    classes: Sequence[str],
    event: str,
    resolved: Sequence[str],
) -> DataFrame:
    """Apply ``pivot_outcomes`` and add the rate of ``event`` among the ``resolved`` classes only."""
    return with_resolved_rate(
        pivot_outcomes(df, keys, outcome, classes), event, resolved
    )


def with_resolved_rate(
    pivoted: DataFrame, event: str, resolved: Sequence[str]
) -> DataFrame:
    """Add ``resolved_count`` and the ``event`` rate relative to it to ``pivot_outcomes`` output."""
    counts = pivoted.withColumn(
        "resolved_count", row_sum(name.lower() for name in resolved)
    )
    return counts.withColumn(
        f"{event.lower()}_rate", percent(event.lower(), "resolved_count")
    )


def mean_by(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_column: str = "mean",
) -> DataFrame:
    """Compute ``total_count`` and the mean of finite values, including zeros, per group."""
    return df.groupBy(*as_columns(keys)).agg(
        F.count("*").alias("total_count"),
        overflow_safe(F.avg, finite_or_null(value)).alias(output_column),
    )


def reindex_by_columns(
    summary: DataFrame, columns: Sequence[str], name_column: str
) -> DataFrame:
    """Reindex a summary keyed by ``column_no`` to one row per column and add the column names.

    Columns missing from the summary (e.g. for empty input) get zero counts and null statistics.
    """
    count_columns = [column for column, dtype in summary.dtypes if dtype == "bigint"]
    name_lookup = summary.sparkSession.range(0, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"),
        name_at("id", columns).alias(name_column),
    )
    # Safe to broadcast: the summary has at most one row per column.
    return name_lookup.join(F.broadcast(summary), "column_no", "left").fillna(
        0, count_columns
    )
