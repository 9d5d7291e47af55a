"""Check the error bounds of approximate queries against exact ranks and counts."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tassel.operators import levels
from tassel.operators.quantiles import approx_five_number_summary
from tassel.plans.profiles import distinct_counts_approx
from tassel.queries import exploration
from tassel.schema import CONTINUOUS_MEASURES, FEATURES, STUDENT_TYPES
from tests.support.plans import get_query_plan
from tests.support.tables import read_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_valid_values(rows, column):
    values = (row[column] for row in rows if row[column] is not None)
    return [value for value in values if isinstance(value, str) or math.isfinite(value)]


def assert_near_quantile(estimate, values, probability):
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_distinct_counts(spark, data_dir):
    students = read_rows(data_dir, "students")
    results = exploration.distinct_counts_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in results) == sorted(STUDENT_TYPES)
    for column, value_count, estimate in results:
        values = get_valid_values(students, column)
        assert value_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def test_box_plots(spark, data_dir):
    students = read_rows(data_dir, "students")
    groups = {
        (target, measure): get_valid_values(
            [row for row in students if row["target"] == target], measure
        )
        for target in {row["target"] for row in students}
        for measure in CONTINUOUS_MEASURES
    }
    results = exploration.outcome_boxes_approx(spark, data_dir).collect()
    assert len(results) == sum(map(bool, groups.values()))
    for target, measure, value_count, *quantiles in results:
        values = groups[target, measure]
        assert (value_count, quantiles[0], quantiles[4]) == (
            len(values),
            min(values),
            max(values),
        )
        assert quantiles == sorted(quantiles)
        for quartile in (1, 2, 3):
            assert_near_quantile(quantiles[quartile], values, quartile / 4)


def test_quintile_edges(spark, data_dir):
    students = read_rows(data_dir, "students")
    results = exploration.quintile_edges_approx(spark, data_dir).collect()
    expected = [(name, i) for name in FEATURES if students for i in (1, 2, 3, 4)]
    assert sorted(row[:2] for row in results) == expected
    for feature, edge_no, value_count, edge, values_below in results:
        values = get_valid_values(students, feature)
        assert (value_count, values_below) == (
            len(values),
            sum(value < edge for value in values),
        )
        assert_near_quantile(edge, values, edge_no / 5)


def test_tree_aggregation_over_many_partitions_stays_within_error_bounds(
    spark, monkeypatch
):
    monkeypatch.setattr(levels, "FAN_IN", 7)
    num_rows = 3_000_000
    df = spark.range(0, num_rows, numPartitions=300).selectExpr(
        f"double(id * 7919 % {num_rows}) AS x"
    )
    summary = approx_five_number_summary(df, [], ["x"])
    counts = distinct_counts_approx(df)
    for result in (summary, counts):
        assert re.findall(r"Exchange (\w+)", get_query_plan(result)) == [
            "SinglePartition",
            *["hashpartitioning"] * 2,
        ]
    quartiles = [quartile * num_rows / 4 for quartile in range(5)]
    assert summary.first()[1:] == pytest.approx(
        [num_rows, *quartiles], abs=0.001 * num_rows
    )
    assert counts.first().distinct_estimate == pytest.approx(num_rows, rel=0.03)


def test_states_per_reducer_are_bounded_by_fan_in(spark, monkeypatch):
    monkeypatch.setattr(levels, "FAN_IN", 5)
    max_fan_in = levels.MergeableAggregate(
        F.count("*"), lambda state: F.greatest(F.max(state), F.count("*"))
    )
    one_row_per_task = spark.range(0, 125, numPartitions=125)
    assert levels.tree_aggregate(
        one_row_per_task, [], {"widest": max_fan_in}
    ).first() == (5,)
