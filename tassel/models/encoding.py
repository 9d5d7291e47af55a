"""Target encoding and missing value imputation for tree models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.numbers import finite_or_null, row_sum
from tassel.operators.partitioning import broadcast_if_small
from tassel.operators.tables import stack_columns
from tassel.runtime import checkpoint_eagerly

# Pseudo-count used to smooth each category's class proportions towards the global priors.
SMOOTHING_ROWS = 10


def fill_missing_numbers(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Impute null and non-finite values with 0, the grade of a semester with no passed courses."""
    return df.withColumns(
        {name: F.coalesce(finite_or_null(name), F.lit(0)) for name in numeric_cols}
    )


class TargetEncoding:
    """Lookup table of smoothed class proportions for each category in the training data.

    Trees split on these proportions instead of the category codes. This needs no category ordering
    and keeps every category seen in training, regardless of cardinality. Null is treated as its
    own category, and unseen categories fall back to the global class priors.
    """

    def __init__(self, train: DataFrame, columns: Sequence[str], classes: int):
        self._columns = columns
        self._classes = range(classes)
        counts = [F.count_if(F.col("label") == label) for label in self._classes]
        totals = train.agg(*counts).first()
        self._overall = [total / max(sum(totals), 1) for total in totals]
        smoothed_rates = [
            (count + SMOOTHING_ROWS * prior) / (row_sum(counts) + SMOOTHING_ROWS)
            for count, prior in zip(counts, self._overall)
        ]
        by_category = stack_columns(train, columns, ["label"]).groupBy(
            "column_no", "value"
        )
        lookup_df = by_category.agg(
            *[rate.alias(f"_share{label}") for label, rate in enumerate(smoothed_rates)]
        )
        self._table = broadcast_if_small(checkpoint_eagerly(lookup_df))

    @property
    def features(self) -> list[str]:
        """Names of the columns added by ``apply``."""
        return [
            f"{name}_share{label}" for name in self._columns for label in self._classes
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the target-encoded features for each categorical column."""
        for column_index, name in enumerate(self._columns):
            lookup_df = self._table.where(F.col("column_no") == column_index)
            encoded_cols = {
                f"{name}_share{label}": F.coalesce(f"_share{label}", F.lit(prior))
                for label, prior in enumerate(self._overall)
            }
            df = df.join(lookup_df, F.col(name).eqNullSafe(F.col("value")), "left")
            df = df.withColumns(encoded_cols).drop(*lookup_df.columns)
        return df
