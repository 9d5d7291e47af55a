"""Tests for exact chart values given known outcome counts.

Count tuples are ordered as (dropout, enrolled, graduate).
"""

import pytest

from tassel.plans import charts
from tassel.plans.scatter import admission_vs_sem1_sample
from tassel.schema import OUTCOMES
from tassel.sources.tables import read_students
from tests.support.compare import assert_matches_definition
from tests.support.tables import create_table_df


def create_students_df(spark, counts, **values):
    targets = [
        outcome for outcome, count in zip(OUTCOMES, counts) for _ in range(count)
    ]
    return create_table_df(
        spark, "students", [values | {"target": target} for target in targets]
    )


def test_outcome_distribution_percentages(spark):
    distribution = charts.outcome_distribution(
        create_students_df(spark, (1421, 794, 2209))
    )
    assert min(distribution.collect()) == ("Dropout", 1421, 32.120253164556964)


@pytest.mark.parametrize(
    ("chart", "counts", "rate"),
    [
        (charts.dropout_by_admission_grade, (8, 1, 3), 66.66666666666667),
        (charts.dropout_by_age, (58, 16, 100), 33.333333333333336),
        (charts.dropout_by_mother_qualification, (96, 4, 30), 73.84615384615384),
        (charts.dropout_by_father_qualification, (0, 0, 1), 0.0),
        (charts.outcome_by_mother_occupation, (51, 0, 19), 51 / 70 * 100),
        (charts.outcome_by_father_occupation, (0, 1, 0), 0.0),
    ],
)
def test_dropout_rate_denominator_includes_enrolled_students(
    spark, chart, counts, rate
):
    (row,) = chart(create_students_df(spark, counts)).collect()
    assert (row.total_count, row.dropout_rate) == (sum(counts), rate)


def test_scholarship_dropout_rate_excludes_enrolled_students(spark):
    students = create_students_df(spark, (134, 130, 835), scholarship=1)
    (row,) = charts.dropout_by_scholarship(students).collect()
    assert row == (1, "Scholarship", 1099, 134, 130, 835, 969, 13.828689370485035)


@pytest.mark.parametrize("oversampling", [0.5, 1.0])
def test_sample_is_complete_with_insufficient_oversampling(
    spark, sample_dir, oversampling
):
    sample = admission_vs_sem1_sample(
        read_students(spark, sample_dir), oversampling=oversampling
    )
    assert_matches_definition(sample, sample_dir, "admission_vs_sem1_sample")
