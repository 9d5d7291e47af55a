"""Tests for moments and model fits on finite values whose squares overflow, using synthetic data."""

import random
from fractions import Fraction
from statistics import mean, stdev

import numpy as np
import pytest

from tassel.plans import factors, logistic_studies, profiles, reports, schools
from tassel.queries import streams, student_files
from tassel.schema import FEATURES, OUTCOMES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    HEADER,
    make_student_lines,
    line_text,
    create_table_df,
    write_tables,
)


@pytest.fixture(scope="module", params=[(1e200,), (1.7e308, 1.7e308, -1.7e308)])
def rows(request) -> list[dict]:
    """Generate students for two schools; the first has graduates with huge admission grades."""
    rng = random.Random(3)
    students = [
        {name: rng.randint(17, 60) for name in FEATURES}
        | {"student_id": i, "school_id": i % 2, "cohort_year": 2012 + i // 100}
        | {"target": rng.choice(OUTCOMES)}
        for i in range(300)
    ]
    for student, grade in zip(students[::2], request.param):
        student |= {"admission_grade": grade, "target": "Graduate"}
    return students


@pytest.fixture(scope="module")
def students(spark, rows):
    return create_table_df(spark, "students", rows).repartition(5, "student_id")


def expected_pearson(rows, value_fn) -> float:
    grades = np.array([float(row["admission_grade"]) for row in rows])
    return pytest.approx(
        np.corrcoef(grades / np.abs(grades).max(), list(map(value_fn, rows)))[0, 1]
    )


def sem1_grade(row: dict) -> float:
    return row["sem1_grade"]


def filter_grade_pair(pairs_df, first_col="feature1", second_col="feature2"):
    return pairs_df.where(
        f"{first_col} = 'admission_grade' AND {second_col} = 'sem1_grade'"
    )


def test_feature_correlations_handle_huge_values(spark, students, rows, tmp_path):
    expected = expected_pearson(rows, sem1_grade)
    assert (
        filter_grade_pair(reports.feature_correlations(students)).first().correlation
        == expected
    )
    lines = make_student_lines([HEADER, *(line_text(**row) for row in rows)])
    data_dir = write_tables(tmp_path, parts=3, student_lines=lines)
    streamed_df = streams.stream_feature_correlations(spark, data_dir)
    assert filter_grade_pair(streamed_df).first().correlation == expected
    published_df = student_files.descriptive_reports_job(spark, data_dir)
    assert filter_grade_pair(published_df, "name1", "name2").first().amount == expected


@pytest.mark.parametrize("skipped", [False, True])
def test_huge_value_affects_only_pairwise_complete_correlations(spark, rows, skipped):
    overrides = {"sem1_grade": None} if skipped else {}
    rows = [
        row | overrides if abs(row["admission_grade"]) > 1e9 else row for row in rows
    ]
    pairs_df = factors.feature_correlations_pairwise(
        create_table_df(spark, "students", rows)
    )
    for pair in filter_grade_pair(pairs_df).collect():
        complete_rows = [
            row for row in rows if row["target"] == pair.target and row["sem1_grade"]
        ]
        assert pair.correlation == expected_pearson(complete_rows, sem1_grade)


def test_profile_ranking_and_school_summary_handle_huge_values(students, rows):
    grades = [Fraction(row["admission_grade"]) for row in rows]
    profile_df = profiles.numeric_column_profile(students).where(
        "column_name = 'admission_grade'"
    )
    assert profile_df.select("mean", "stddev").first() == pytest.approx(
        [mean(grades), stdev(grades)]
    )
    ranking_df = factors.graduation_correlation_ranking(students).where(
        "feature = 'admission_grade'"
    )
    assert ranking_df.first().correlation == expected_pearson(
        rows, lambda row: row["target"] == "Graduate"
    )
    for school in schools.school_outcome_summary(students).collect():
        assert school.grade_correlation == expected_pearson(
            rows[school.school_id :: 2], sem1_grade
        )


@pytest.mark.parametrize(
    "study",
    [
        logistic_studies.logistic_penalty_path,
        logistic_studies.cohort_backtest,
        logistic_studies.school_logistic_models,
        lambda students: logistic_studies.school_logistic_models(
            students, max_group_rows=10
        ),
        lambda students: logistic_studies.logistic_cross_validation(students)[0].drop(
            "is_best"
        ),
    ],
    ids=["path", "backtest", "schools", "large_schools", "folds"],
)
def test_logistic_studies_are_invariant_to_feature_scale(students, study):
    scaled_df = students.withColumn(
        "admission_grade", students.admission_grade * 2.0**-520
    )
    actual = study(students).drop("admission_grade_coef").collect()
    expected = study(scaled_df).drop("admission_grade_coef").collect()
    assert actual and np.isfinite(np.array(actual, float)).all()
    assert_same_rows(actual, expected)
