"""Tests that order-dependent operators give the same results whether or not skewed groups are split."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tassel.operators import ordering
from tassel.operators.partitioning import (
    repartition_deterministically,
    broadcast_if_small,
    split_large_groups,
    repartition_if_small,
)
from tassel.operators.quantiles import five_number_summary, five_number_summary_of_many
from tassel.plans.changes import outcome_transitions
from tassel.runtime import create_local_df
from tassel.sources.tables import read_students, read_table
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    nulls_first_key,
)
from tests.support.plans import get_query_plan

LIMITS = [10_000, 40]
SCHEMA = "key string, value double, id int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 150 + [str(rng.randint(0, 30)) for _ in range(250)]
    values = [None, 0.0, 1.0]
    return [
        (key, rng.choice([*values, rng.random()]), row_id)
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_local_df(spark, rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def groups(rows):
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (nulls_first_key(row[1]), row[2])):
        rows_by_key[row[0]].append(row)
    return list(rows_by_key.values())


def test_split_large_groups_isolates_only_oversized_groups(table):
    split = split_large_groups(table, ["key"], 40)
    assert {row.key for row in split.large.collect()} == {"hot", None}
    assert (split.small.count(), split.large_groups, split.slices) == (250, 2, 9)
    assert split_large_groups(table, ["key"], 200).large is None


@pytest.mark.parametrize("limit", LIMITS)
def test_running_totals(table, groups, limit):
    result = ordering.with_running_total(
        table, ["key"], ["value", "id"], F.col("id"), limit
    )
    expected = [
        (*row, running_total, sum(row[2] for row in group))
        for group in groups
        for row, running_total in zip(group, accumulate(row[2] for row in group))
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_ranks_in_descending_order(table, groups, limit):
    result = ordering.with_rank(
        table, ["key"], [F.desc("value"), F.desc("id")], "rank", limit
    )
    expected = [
        (*row, rank)
        for group in groups
        for rank, row in enumerate(group[::-1], start=1)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_with_previous_returns_lagged_values(table, groups, limit):
    result = ordering.with_previous(
        table, ["key"], ["value", "id"], ["value", "id"], limit
    )
    expected = [
        (*row, previous_row and previous_row[1:])
        for group in groups
        for row, previous_row in zip(group, [None, *group])
    ]
    actual = [
        (*row[:3], row.previous and tuple(row.previous)) for row in result.collect()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_files", [100_000, 3])
def test_positions_are_consecutive_across_partitions(
    table, rows, monkeypatch, max_files
):
    monkeypatch.setattr(ordering, "MAX_ORDERED_FILES", max_files)
    result = ordering.sorted_with_position(table, ["value", "id"])
    sorted_rows = sorted(rows, key=lambda row: (nulls_first_key(row[1]), row[2]))
    assert result.rdd.getNumPartitions() <= max_files
    assert result.collect() == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("fan_in", [1024, 2])
def test_top_k_per_group(table, groups, fan_in):
    result = ordering.top_k(table, ["key"], ["value", "id"], 7, fan_in=fan_in)
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:7], start=1)
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("limit", [10_000, 5])
@pytest.mark.parametrize("summary", [five_number_summary, five_number_summary_of_many])
def test_quartiles_match_numpy(table, groups, summary, limit):
    expected = []
    for group in groups:
        values = [row[1] for row in group if row[1] is not None]
        quantiles = (
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
            if values
            else [None] * 5
        )
        expected.append((group[0][0], "value", len(group), len(values), *quantiles))
    assert_same_rows(summary(table, ["key"], ["value"], limit).collect(), expected)


def test_quartiles_interpolate_and_skip_non_finite_values(spark):
    groups = {
        "a": [1, 2, 4, 10, math.nan, math.inf],
        "b": [None],
        "c": [-1.7e308, 1.7e308],
    }
    rows = [(key, value, 0) for key, values in groups.items() for value in values]
    summary_df = five_number_summary(
        create_local_df(spark, rows, SCHEMA), ["key"], ["value"]
    )
    assert_same_rows(
        summary_df.drop("measure").collect(),
        [
            ("a", 6, 4, 1.0, 1.75, 3.0, 5.5, 10.0),
            ("b", 1, 0, None, None, None, None, None),
            ("c", 2, 2, -1.7e308, -0.85e308, 0.0, 0.85e308, 1.7e308),
        ],
    )


def test_outcome_transitions_handle_skewed_student_changes(spark, awkward_dir):
    changes_df = read_table(spark, awkward_dir, "student_changes")
    result = outcome_transitions(
        read_students(spark, awkward_dir), changes_df, max_group_rows=10
    )
    assert_matches_definition(result, awkward_dir, "outcome_transitions")


def test_broadcast_size_estimate_includes_string_length(spark):
    df = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert "broadcast" in get_query_plan(broadcast_if_small(df, 20_000), "extended")
    assert "broadcast" not in get_query_plan(broadcast_if_small(df, 5_000), "extended")


def test_repartitions_only_inputs_with_fewer_partitions_than_cores(spark):
    one_partition_df, four_partition_df = (
        spark.range(0, 100, numPartitions=count) for count in (1, 4)
    )
    assert repartition_if_small(one_partition_df, ["id"]).rdd.getNumPartitions() == 4
    assert repartition_if_small(four_partition_df, ["id"]) is four_partition_df


def test_deterministic_repartition_is_materialised_and_independent_of_input_partitioning(
    spark,
):
    def collect_layout(num_partitions):
        repartitioned_df = repartition_deterministically(
            spark.range(0, 100, numPartitions=num_partitions), "id", 100
        )
        assert "Exchange" not in get_query_plan(repartitioned_df)
        return repartitioned_df.select("id", F.monotonically_increasing_id()).collect()

    assert collect_layout(1) == collect_layout(13) and len(collect_layout(1)) == 100
