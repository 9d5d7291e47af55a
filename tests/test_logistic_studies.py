"""Tests comparing batched logistic regression fits with individual brute-force fits."""

import numpy as np
import pytest

from tassel.jobs.tuning import run_logistic_tuning
from tassel.models import many_logistic
from tassel.models.classifiers import fit_binary_logistic
from tassel.plans import logistic_studies
from tassel.plans.graduation import build_graduation_examples
from tassel.schema import FEATURES
from tassel.sources.tables import read_students, table_path
from tests.support import brute_force
from tests.support.brute_force import filter_finite_rows, to_matrix
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, create_table_df


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_minimiser(fit, rows, penalty, l1_share=0.0):
    x, coefs = to_matrix(rows), list(fit[-5:])
    expected_coefs = brute_force.logistic(x, rows.label, penalty, l1_share)
    for solution in (coefs, expected_coefs):
        objective = brute_force.objective(x, rows.label, solution, penalty, l1_share)
        assert fit.objective == pytest.approx(objective, rel=1e-6)
    assert [coef == 0 for coef in coefs[1:]] == [
        coef == 0 for coef in expected_coefs[1:]
    ]


def test_penalty_path_minimises_objective_for_each_penalty(spark, data_dir):
    rows = filter_finite_rows(brute_force.register(data_dir))
    results = logistic_studies.logistic_penalty_path(
        read_students(spark, data_dir)
    ).collect()
    assert [row.penalty for row in results] == [0.3, 0.1, 0.03, 0.01, 0.001]
    assert [row.objective for row in results] == sorted(
        (row.objective for row in results), reverse=True
    )
    for row in results:
        assert row.train_rows == len(rows)
        assert_is_minimiser(row, rows, row.penalty, l1_share=0.8)


def test_penalty_path_coefficients_match_mllib(spark, tiny_dir):
    students = read_students(spark, tiny_dir)
    (fit,) = logistic_studies.logistic_penalty_path(students, [0.03]).collect()
    mllib_model = fit_binary_logistic(
        build_graduation_examples(students), FEATURES, 100, 0.03
    ).stages[-1]
    assert list(fit[-5:]) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-3
    )


def test_cross_validation_pools_held_out_losses_and_saves_best_model(
    spark, data_dir, tmp_path
):
    rows = filter_finite_rows(brute_force.register(data_dir))
    results = run_logistic_tuning(
        spark, table_path(data_dir, "students"), str(tmp_path)
    ).collect()
    assert len(results) == 6
    for result in results:
        total_loss = 0.0
        for fold, held_out in rows.groupby("fold"):
            train = rows[rows.fold != fold]
            coefs = brute_force.logistic(to_matrix(train), train.label, *result[:2])
            total_loss += brute_force.log_losses(
                to_matrix(held_out), held_out.label, coefs
            ).sum()
        assert result.scored_rows == len(rows)
        assert result.log_loss == pytest.approx(total_loss / len(rows), rel=1e-4)

    (best,) = [result for result in results if result.is_best]
    assert best == min(
        results, key=lambda row: (row.log_loss, -row.penalty, -row.l1_share)
    )
    saved_coefs = dict(
        spark.read.parquet(f"{tmp_path}/model_terms").drop("model_name").collect()
    )
    expected_coefs = brute_force.logistic(
        to_matrix(rows), rows.label, best.penalty, best.l1_share
    )
    assert [saved_coefs[term] for term in ("intercept", *FEATURES)] == pytest.approx(
        expected_coefs, abs=1e-3
    )


def test_backtest_scores_each_year_with_model_trained_on_prior_years(spark, data_dir):
    rows = filter_finite_rows(brute_force.register(data_dir)).dropna(
        subset="cohort_year"
    )
    results = logistic_studies.cohort_backtest(read_students(spark, data_dir)).collect()
    assert [result.cohort_year for result in results] == sorted(set(rows.cohort_year))[
        1:
    ]
    for year, *metrics in results:
        train = rows[rows.cohort_year < year]
        test = rows[rows.cohort_year == year]
        coefs = brute_force.logistic(to_matrix(train), train.label, 0.01)
        expected_graduates = brute_force.predict_probabilities(
            to_matrix(test), coefs
        ).sum()
        loss = brute_force.log_losses(to_matrix(test), test.label, coefs).mean()
        assert metrics[:3] == [len(train), len(test), test.label.sum()]
        assert metrics[3:] == pytest.approx([expected_graduates, loss], rel=2e-4)


def test_backtest_skips_years_until_training_data_has_both_labels(spark):
    target_by_year = {
        2010: "Dropout",
        2011: "Dropout",
        2012: "Graduate",
        2013: "Dropout",
    }
    rows = [
        {
            "student_id": year,
            "cohort_year": year,
            "target": target,
            **dict.fromkeys(FEATURES, 1),
        }
        for year, target in target_by_year.items()
    ]
    (result,) = logistic_studies.cohort_backtest(
        create_table_df(spark, "students", rows)
    ).collect()
    assert result == pytest.approx((2013, 3, 1, 0, 1 / 3, np.log(3 / 2)))
    assert logistic_studies.cohort_backtest(
        create_table_df(spark, "students", [])
    ).isEmpty()


@pytest.mark.parametrize("max_group_rows", [100_000, 25])
def test_fits_optimal_model_for_each_school_with_both_labels(
    spark, data_dir, max_group_rows
):
    rows_by_school = dict(
        iter(filter_finite_rows(brute_force.register(data_dir)).groupby("school_id"))
    )
    students = read_students(spark, data_dir)
    fits = logistic_studies.school_logistic_models(
        students, 0.01, max_group_rows
    ).collect()
    two_class_schools = [
        school for school, rows in rows_by_school.items() if rows.label.nunique() == 2
    ]
    assert sorted(fit.school_id for fit in fits) == sorted(two_class_schools)
    for fit in fits:
        rows = rows_by_school[fit.school_id]
        assert (fit.train_rows, fit.graduates) == (len(rows), rows.label.sum())
        assert_is_minimiser(fit, rows, 0.01)


def test_batched_distributed_school_fits_match_single_task_fits(
    spark, tiny_dir, monkeypatch
):
    rows = read_rows(tiny_dir, "students")
    rows = [row | {"age": 20, "school_id": row["student_id"] % 5} for row in rows]
    rows = [
        row | {"target": "Graduate"} if row["school_id"] == 4 else row for row in rows
    ]
    students = create_table_df(spark, "students", rows)
    single_task_fits = logistic_studies.school_logistic_models(students).collect()
    monkeypatch.setattr(many_logistic, "LARGE_GROUPS_AT_ONCE", 3)
    distributed_fits = logistic_studies.school_logistic_models(
        students, max_group_rows=100
    ).collect()
    assert_same_rows(distributed_fits, single_task_fits)
    assert [fit.age_coef for fit in distributed_fits] == [0.0] * 4
