"""Label indexing, feature preparation and train/test splitting."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import as_column
from tassel.functions.labels import SEED, TRAIN_FRACTION, is_held_out
from tassel.functions.numbers import bucket_number
from tassel.operators.ordering import sorted_with_position
from tassel.operators.partitioning import broadcast_if_small
from tassel.operators.quantiles import bucket_edges
from tassel.operators.summaries import value_counts


def build_label_index(df: DataFrame, column: str) -> DataFrame:
    """Map each non-null ``class`` to a 0-based ``label``, by descending frequency, then by name."""
    counts = value_counts(df.select(as_column(column).alias("class")).dropna(), "class")
    ranked_df = sorted_with_position(counts, [F.desc("count"), "class"])
    return ranked_df.select(
        "class", (F.col("position") - 1).cast("double").alias("label")
    )


def index_labels(df: DataFrame, column: str) -> DataFrame:
    """Add the class index as ``label``, dropping rows with a null class.

    Unlike ``StringIndexer``, this keeps the mapping in a DataFrame, so it handles any cardinality.
    """
    label_index = broadcast_if_small(
        build_label_index(df, column).withColumnRenamed("class", "_class")
    )
    return df.join(label_index, as_column(column) == F.col("_class")).drop("_class")


def build_feature_assembler(columns: Sequence[str]) -> VectorAssembler:
    """Build a pipeline stage that assembles ``features`` and fails on missing values."""
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid="error"
    )


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``features``, a vector of the columns in the given order."""
    return build_feature_assembler(columns).transform(df)


def bucket_name(column: str) -> str:
    """Return the name of the bucket index column for ``column``."""
    return f"{column}_bucket"


def with_quantile_buckets(
    df: DataFrame, columns: Sequence[str], num_buckets: int = 5, error: float = 0.0
) -> DataFrame:
    """Add ``<column>_bucket`` for equal-frequency buckets, all fitted in a single scan.

    Values on a boundary go to the higher bucket. Non-finite values get a null bucket.
    """
    edges = bucket_edges(df, columns, num_buckets, error)
    return df.withColumns(
        {bucket_name(name): bucket_number(name, edges[name]) for name in columns}
    )


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets without stratification.

    With a ``key``, the split is deterministic per key, rows with a null key go to the training
    set, and no sort is needed. Without one, the split also depends on the input partitioning.
    """
    if key is None:
        train_df, test_df = df.randomSplit([train_fraction, 1 - train_fraction], seed)
        return train_df, test_df
    is_test = is_held_out(key, train_fraction, seed).eqNullSafe(True)
    return df.where(~is_test), df.where(is_test)
