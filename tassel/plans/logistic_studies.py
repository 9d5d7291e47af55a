"""Analyses that fit many logistic graduation models: per penalty, fold, year or school."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.functions.labels import hash_bucket
from tassel.models.coefficients import terms_table
from tassel.models.many_logistic import (
    FitConfig,
    fit_per_group,
    segmented_examples,
    term_types,
)
from tassel.operators.partitioning import MAX_GROUP_ROWS
from tassel.operators.tables import rename_columns
from tassel.plans.graduation import build_graduation_examples
from tassel.runtime import create_local_df
from tassel.schema import FEATURES, to_ddl

RIDGE_PENALTY = 0.01
PATH_PENALTIES = (0.3, 0.1, 0.03, 0.01, 0.001)
PATH_L1_RATIO = 0.8
PENALTY_GRID = (0.3, 0.03, 0.003)
L1_RATIO_GRID = (0.0, 0.8)
NUM_FOLDS = 5


def logistic_penalty_path(
    students: DataFrame,
    penalties: Sequence[float] = PATH_PENALTIES,
    l1_share: float = PATH_L1_RATIO,
) -> DataFrame:
    """Fit the elastic-net regularization path to convergence, showing when each feature enters."""
    with segmented_examples(
        build_graduation_examples(students), FEATURES, F.lit(0)
    ) as examples:
        fits = examples.fit(
            [FitConfig((0,), penalty, l1_share) for penalty in penalties]
        )
    rows = [
        (penalty, fit.rows, fit.objective, *fit.terms)
        for penalty, fit in zip(penalties, fits)
    ]
    types = {"penalty": "double", "train_rows": "bigint", "objective": "double"}
    return create_local_df(
        students.sparkSession, rows, to_ddl(types | term_types(FEATURES))
    )


def logistic_cross_validation(
    students: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    l1_ratios: Sequence[float] = L1_RATIO_GRID,
    num_folds: int = NUM_FOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the pooled out-of-fold log loss per grid point, and the best model's coefficients.

    The best model is refitted on all rows. Ties go to the simpler model: the larger penalty, then
    the larger L1 ratio.
    """
    grid = list(product(penalties, l1_ratios))
    fold_col = hash_bucket("student_id", num_folds)
    with segmented_examples(
        build_graduation_examples(students), FEATURES, fold_col
    ) as examples:
        all_folds = tuple(sorted(examples.segments))
        train_folds = {
            fold: tuple(other for other in all_folds if other != fold)
            for fold in all_folds
        }
        trials = list(product(all_folds, grid))
        fits = examples.fit(
            [FitConfig(train_folds[fold], *params) for fold, params in trials]
        )
        losses = dict.fromkeys(grid, 0.0)
        for (_, params), result in zip(
            trials, examples.test(fits, [fold for fold, _ in trials])
        ):
            losses[params] += result.total_loss
        best_params = min(sorted(grid, reverse=True), key=losses.get)
        (best_fit,) = examples.fit([FitConfig(all_folds, *best_params)])

    spark = students.sparkSession
    rows = [
        (*params, best_fit.rows, losses[params] / best_fit.rows, params == best_params)
        for params in grid
    ]
    schema = "penalty double, l1_share double, scored_rows bigint, log_loss double, is_best boolean"
    coefficients = terms_table(
        spark, "cross_validated_logistic", FEATURES, best_fit.terms
    )
    return create_local_df(spark, rows, schema), coefficients


def cohort_backtest(students: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Backtest each cohort year with a model trained on all earlier cohorts.

    A year is evaluated only if the earlier cohorts contain both graduates and non-graduates.
    """
    cohort_examples = build_graduation_examples(
        students.where(F.col("cohort_year").isNotNull()), ["cohort_year"]
    )
    with segmented_examples(cohort_examples, FEATURES, "cohort_year") as examples:
        years = sorted(examples.segments)
        configs, prior_rows, prior_graduates = {}, 0, 0
        for index, year in enumerate(years):
            if 0 < prior_graduates < prior_rows:
                configs[year] = FitConfig(tuple(years[:index]), penalty)
            prior_rows += examples.segments[year].rows
            prior_graduates += examples.segments[year].positives
        fits = examples.fit(list(configs.values()))
        results = examples.test(fits, list(configs))

    rows = [
        (
            year,
            fit.rows,
            result.rows,
            result.positives,
            result.expected_positives,
            result.mean_loss,
        )
        for year, fit, result in zip(configs, fits, results)
    ]
    schema = (
        "cohort_year smallint, train_rows bigint, test_rows bigint, graduates bigint, "
        "expected_graduates double, log_loss double"
    )
    return create_local_df(students.sparkSession, rows, schema)


def school_logistic_models(
    students: DataFrame,
    penalty: float = RIDGE_PENALTY,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Fit a separate model for each school that has both graduates and non-graduates."""
    examples = build_graduation_examples(students, ["school_id"])
    fits = fit_per_group(
        examples, "school_id", "student_id", FEATURES, penalty, max_group_rows
    )
    return rename_columns(fits, {"rows": "train_rows", "positives": "graduates"})
