"""Helpers for combining model tables with the rows to be scored.

Small tables are embedded in the query plan as literals. Larger ones are joined, with the same
results.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tassel.operators.ordering import sorted_with_position
from tassel.operators.partitioning import broadcast_if_small

MAX_CONSTANT_ROWS = 200_000


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect a model table if it is small enough to embed as literals, else return None."""
    rows = df.take(MAX_CONSTANT_ROWS + 1)
    return rows if len(rows) <= MAX_CONSTANT_ROWS else None


def replicate_per_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return the Cartesian product with ``models``, using an equi-join on a model index."""
    indexed_df = sorted_with_position(models, ["model_name"]).withColumnRenamed(
        "position", "_model"
    )
    model_idx = F.explode(F.sequence(F.lit(1), F.lit(max(indexed_df.count(), 1))))
    joined_df = df.withColumn("_model", model_idx).join(
        broadcast_if_small(indexed_df), "_model"
    )
    return joined_df.drop("_model")
