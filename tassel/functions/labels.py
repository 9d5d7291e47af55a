"""Label expressions and deterministic, hash-based sampling by row key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_column
from tassel.schema import GRADUATE

SEED = 1234
TRAIN_FRACTION = 0.8
SPLIT_RESOLUTION = 10_000
_LEADING_DIGITS = 8


def binary_label(outcome: ColumnOrName, positive_class: str = GRADUATE) -> Column:
    """Return 1.0 for an exact match with the positive class, otherwise 0.0 (including for null)."""
    return F.when(as_column(outcome) == positive_class, 1.0).otherwise(0.0)


def flag_label(flag: ColumnOrName, true_label: str, false_label: str) -> Column:
    """Map a numeric flag to a display label, treating zero and null as false."""
    return F.when(as_column(flag) != 0, true_label).otherwise(false_label)


def key_digest(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return the MD5 of ``<seed>:<key>``, a pseudorandom sort key reproducible in other systems."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))


def hash_bucket(key: ColumnOrName, num_buckets: int, seed: int = SEED) -> Column:
    """Return a bucket in ``[0, num_buckets)`` that depends only on the key and seed."""
    return _digest_prefix_value(key, seed) % num_buckets


def hash_fraction(key: ColumnOrName, seed: int = SEED) -> Column:
    """Scale a key's digest to a fraction in [0, 1)."""
    return _digest_prefix_value(key, seed) / 16**_LEADING_DIGITS


def is_held_out(
    key: ColumnOrName, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return whether a key is in the test split, independent of row order, storage and other rows."""
    return hash_bucket(key, SPLIT_RESOLUTION, seed) >= round(
        train_fraction * SPLIT_RESOLUTION
    )


def _digest_prefix_value(key: ColumnOrName, seed: int) -> Column:
    return F.conv(F.substring(key_digest(key, seed), 1, _LEADING_DIGITS), 16, 10).cast(
        "bigint"
    )
