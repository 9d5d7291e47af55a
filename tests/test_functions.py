"""Tests for column expressions on typical and edge-case values."""

import math

import pytest
from pyspark.sql import functions as F

from tassel.functions import numbers
from tassel.functions.columns import constant_array
from tassel.functions.labels import binary_label, flag_label, is_held_out, hash_bucket
from tassel.runtime import create_local_df
from tests.support.brute_force import hash_key


def apply(spark, expression, data_type, values):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_finite_checks_reject_null_nan_and_infinity(spark):
    values = [1.5, 1.7e308, None, math.nan, math.inf, -math.inf]
    assert (
        apply(spark, numbers.finite_or_null("x"), "double", values)
        == [1.5, 1.7e308] + [None] * 4
    )
    assert (
        apply(spark, numbers.is_finite("x"), "double", values)
        == [True] * 2 + [False] * 4
    )
    assert apply(spark, numbers.is_finite("x"), "float", [1.5, math.inf, math.nan]) == [
        1,
        0,
        0,
    ]
    assert apply(spark, numbers.finite_or_null("x"), "int", [-(2**31), None]) == [
        -(2**31),
        None,
    ]


def test_bins_truncate_toward_zero_within_int_range(spark):
    values = [
        126.9,
        -0.9,
        -1.9,
        2147483647.5,
        2147483648.0,
        -2147483649.0,
        math.nan,
        math.inf,
    ]
    expected = [126, 0, -1, 2147483647, None, None, None, None]
    assert apply(spark, numbers.integer_bin("x"), "double", values) == expected


def test_boundary_value_goes_to_upper_bucket(spark):
    bucket = numbers.bucket_number("x", [0.0, 2.0])
    assert apply(spark, bucket, "double", [-1, -0.0, 1.9, 2, math.nan]) == [
        0,
        1,
        1,
        2,
        None,
    ]


def test_percentage_functions_differ_in_operation_order(spark):
    df = create_local_df(
        spark, [(8, 4, 12), (0, 0, 0)], "part int, rest int, total int"
    )
    result = df.select(
        numbers.percent("part", "total"),
        numbers.row_percent("part", ["part", "rest"]),
        numbers.complement_rate(numbers.percent("part", "total")),
        numbers.complement_count("total", "part"),
    ).collect()
    assert result[0] == (
        66.66666666666667,
        66.66666666666666,
        100 - 66.66666666666667,
        4,
    )
    assert result[1] == (None, None, None, 0)


def test_sigmoid_handles_extreme_margins(spark):
    margins = [0.0, 1e6, math.inf, -691.0, -1e6, -math.inf, None]
    assert apply(spark, numbers.sigmoid("x"), "double", margins) == [
        0.5,
        1,
        1,
        0,
        0,
        0,
        None,
    ]
    assert apply(spark, numbers.sigmoid("x"), "double", [-690.0])[0] > 0


def test_pearson_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(
        F.lit(0.1).alias("constant"), "id"
    )
    result = df.agg(
        numbers.pearson("constant", "id"), numbers.pearson("id", -F.col("id") / 3)
    )
    assert result.first() == (None, pytest.approx(-1))


def test_binary_label_requires_exact_match(spark):
    outcomes = ["Graduate", "graduate", "Graduate ", "Enrolled", None]
    assert apply(spark, binary_label("x"), "string", outcomes) == [1, 0, 0, 0, 0]


def test_flag_label_treats_zero_and_null_as_false(spark):
    assert apply(spark, flag_label("x", "y", "n"), "int", [1, 9, 0, None]) == list(
        "yynn"
    )


def test_hash_bucket_and_holdout_depend_only_on_key(spark):
    keys = [-(2**63), -1, 0, 2**63 - 1, *range(10**10, 10**10 + 200)]
    assert apply(spark, hash_bucket("x", 5), "bigint", keys) == [
        hash_key(key) % 5 for key in keys
    ]
    held_out = [hash_key(key) % 10_000 >= 8_000 for key in keys]
    assert apply(spark, is_held_out("x"), "bigint", keys) == held_out


def test_constant_array_preserves_precision_and_special_characters(spark):
    doubles = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, None]
    strings = ['"é\\', "😀", ""]
    df = spark.range(1).select(
        constant_array(doubles, "double"), constant_array(strings, "string")
    )
    assert df.first() == (doubles, strings)
