"""Numeric expressions that return null instead of raising on invalid values or division by zero."""

import operator
import sys
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tassel.functions.columns import ColumnOrName, as_column

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
MIN_PROBABILITY = 1e-300
ROUNDING_TOLERANCE = 1e-9
# Doubles scaled by this power of two can be squared and summed without overflow. Aggregates compute
# a scaled sum in the same scan and fall back to it only if the unscaled sum overflows.
_DOWNSCALE_FACTOR = 2.0**-600


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinity. Uses a range check for Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(values: Sequence[ColumnOrName]) -> Column:
    """Return whether all values are non-null and finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(value.between(-sys.float_info.max, sys.float_info.max), value)


def integer_bin(value: ColumnOrName) -> Column:
    """Truncate the value toward zero, returning null if the result does not fit in an int."""
    value = as_column(value)
    return F.when((value > INT_MIN - 1.0) & (value < INT_MAX + 1.0), value.cast("int"))


def bucket_number(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the number of bin edges at or below the value, or null if the value is not finite."""
    value = as_column(value)
    return F.when(
        is_finite(value), row_sum((value >= edge).cast("int") for edge in edges)
    )


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, map(as_column, values), F.lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``. Multiplying first keeps whole percentages exact."""
    return ratio(as_column(part) * 100.0, total)


def row_percent(part: ColumnOrName, columns: Sequence[ColumnOrName]) -> Column:
    """Return ``part`` as a percentage of the sum of ``columns``, dividing first to match the charts."""
    return ratio(part, row_sum(columns)) * 100.0


def complement_rate(rate: ColumnOrName) -> Column:
    """Return 100 minus the given percentage."""
    return 100.0 - as_column(rate)


def complement_count(total: ColumnOrName, part: ColumnOrName) -> Column:
    """Return ``total`` minus ``part``."""
    return as_column(total) - as_column(part)


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert a log-odds margin to a probability; results below ``MIN_PROBABILITY`` become 0."""
    probability = 1.0 / (1.0 + F.exp(-as_column(margin)))
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def zero_if_negligible(value: Column) -> Column:
    """Replace values within rounding error of zero with 0. The tolerance assumes unit-scale values."""
    return F.when(F.abs(value) < ROUNDING_TOLERANCE, 0.0).otherwise(value)


def overflow_safe(aggregate: Callable[[Column], Column], value: ColumnOrName) -> Column:
    """Compute a mean or standard deviation of finite values, rescaling if large doubles overflow."""
    value = as_column(value)
    return F.coalesce(
        finite_or_null(aggregate(value)),
        aggregate(value * _DOWNSCALE_FACTOR) / _DOWNSCALE_FACTOR,
    )


def correlation_from_sums(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute Pearson correlation from centred sums, clipped to [-1, 1] to absorb rounding error."""
    return _clip_correlation(
        finite_or_null(ratio(sum_xy, finite_or_null(F.sqrt(sum_xx) * F.sqrt(sum_yy))))
    )


def pearson(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Aggregate Pearson correlation over non-null pairs; return null if either column is constant.

    ``F.corr`` fails on a constant column in ANSI mode. Constant columns are detected using min and
    max, because rounding error from merging partial variances can make a zero variance nonzero.
    """
    col1, col2 = as_column(col1), as_column(col2)
    x = F.when(col2.isNotNull(), col1)
    y = F.when(col1.isNotNull(), col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    unscaled_corr = correlation_from_sums(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y))
    scaled_std_x, scaled_std_y = (
        F.coalesce(
            finite_or_null(F.sqrt(F.var_pop(col))) * _DOWNSCALE_FACTOR,
            F.sqrt(F.var_pop(col * _DOWNSCALE_FACTOR)),
        )
        for col in (x, y)
    )
    scaled_corr = _clip_correlation(
        ratio(
            F.covar_pop(x * _DOWNSCALE_FACTOR, y * _DOWNSCALE_FACTOR),
            scaled_std_x * scaled_std_y,
        )
    )
    return F.when(both_vary, F.coalesce(unscaled_corr, scaled_corr))


def _clip_correlation(value: Column) -> Column:
    return F.when(F.abs(value) > 1.0, F.signum(value)).otherwise(value)
