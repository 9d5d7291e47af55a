"""Tests for classifier comparison, tuning and explainability, checked against brute-force fits."""

import numpy as np
import pytest

from tassel.models.classifiers import fit_random_forest, score_binary
from tassel.models.trees import score_subforests
from tassel.plans import graduation, outcomes
from tassel.queries.catalog import all_queries
from tassel.schema import FEATURES, OUTCOMES, RESOLVED_OUTCOMES
from tassel.sources.tables import read_students
from tests.support import brute_force
from tests.support.brute_force import filter_finite_rows, to_matrix, one_hot
from tests.support.compare import assert_same_rows
from tests.support.tables import create_table_df


@pytest.fixture(scope="module")
def students(spark, training_dir):
    return read_students(spark, training_dir)


@pytest.fixture(scope="module")
def register(training_dir):
    return brute_force.register(training_dir)


@pytest.fixture(scope="module")
def split(register):
    rows = filter_finite_rows(register)
    return rows[~rows.is_test], rows[rows.is_test]


def accuracy(probabilities, rows) -> float:
    return ((probabilities > 0.5) == rows.label).mean()


@pytest.fixture(scope="module")
def independent(register, split):
    """Return each model's reference probabilities for the test set, using brute-force fits."""
    train, test = split
    x_train = to_matrix(train)
    x_test = to_matrix(test)
    x_all = to_matrix(filter_finite_rows(register))
    buckets = [brute_force.quintile_buckets(x_all, x) for x in (x_train, x_test)]
    return {
        "logistic": brute_force.predict_probabilities(
            x_test, brute_force.logistic(x_train, train.label, 0.3, 0.8)
        ),
        "tree": brute_force.tree(x_train, one_hot(train.label), x_test, merge=True)[
            :, 1
        ],
        "forest": brute_force.forest(train, test),
        "bayes": brute_force.bayes(buckets[0], train.label, buckets[1]),
        "majority": train.label.mean(),
    }


def test_ranking_quality_matches_reference_fits(students, split, independent):
    is_positive = split[1].label.to_numpy() == 1
    results = graduation.model_ranking_quality(students).collect()
    assert sorted(row.model for row in results) == sorted(graduation.CLASSIFIERS)
    for row in results:
        probabilities = independent[row.model]
        auc = (
            np.sign(
                probabilities[is_positive][:, None] - probabilities[~is_positive]
            ).mean()
            + 1
        ) / 2
        brier = np.square(probabilities - is_positive).mean()
        assert (row.positives, row.negatives) == (
            is_positive.sum(),
            (~is_positive).sum(),
        )
        assert (row.auc, row.brier) == pytest.approx((auc, brier), abs=0.02), row.model


def test_model_comparison_matches_reference_fits(students, split, independent):
    test = split[1]
    results = graduation.model_comparison(students).collect()
    assert sorted(row.model for row in results) == sorted(independent)
    for row in results:
        assert row.test_rows == len(test) == row.tp + row.fp + row.fn + row.tn
        assert row.test_graduates == test.label.sum() == row.tp + row.fn
        tolerance = 1e-12 if row.model in ("bayes", "majority") else 0.02
        assert row.accuracy == pytest.approx(
            accuracy(independent[row.model], test), abs=tolerance
        )


def test_forest_tuning_matches_separately_trained_forests(students, register, split):
    rows = filter_finite_rows(register)
    results = graduation.forest_size_tuning(students).collect()
    assert sorted(row[:2] for row in results) == [
        (d, n) for d in (3, 5, 8) for n in (10, 20)
    ]
    for row in results:
        probabilities = brute_force.forest(split[0], rows, row.max_depth, row.trees)
        accuracies = [
            accuracy(probabilities[mask], rows[mask])
            for mask in (~rows.is_test, rows.is_test)
        ]
        assert [row.train_rows, row.test_rows] == [len(subset) for subset in split]
        assert [row.train_accuracy, row.test_accuracy] == pytest.approx(
            accuracies, abs=0.02
        )
    best = min(results, key=lambda row: (-row.test_accuracy, row.max_depth, row.trees))
    assert [row for row in results if row.is_best] == [best]


def test_subforest_scores_range_from_constant_to_full_forest(spark, tiny_dir):
    examples_df = graduation.build_graduation_examples(read_students(spark, tiny_dir))
    forest = fit_random_forest(examples_df, FEATURES, trees=6, max_depth=4)
    scores = score_subforests(
        forest, examples_df, depths=[0, 2, 4], sizes=[1, 6]
    ).toPandas()
    distinct_counts = scores.groupby(["max_depth", "trees"]).probability.nunique()
    assert (distinct_counts[0, 6], distinct_counts[2, 1] <= 4) == (1, True)
    full_forest_scores = scores[(scores.max_depth == 4) & (scores.trees == 6)][
        ["student_id", "probability"]
    ]
    expected = score_binary(forest, examples_df).select("student_id", "probability")
    assert_same_rows(full_forest_scores.itertuples(False), expected.collect())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_leaf_rules_partition_students_with_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = filter_finite_rows(brute_force.register(data_dir))
    rules = graduation.tree_leaf_rules(read_students(spark, data_dir)).toPandas()
    lower_bounds = np.nan_to_num(
        to_matrix(rules, [f"{name}_above" for name in FEATURES]), nan=-np.inf
    )
    upper_bounds = np.nan_to_num(
        to_matrix(rules, [f"{name}_upto" for name in FEATURES]), nan=np.inf
    )
    points = to_matrix(rows)[:, None]
    in_leaf = ((points > lower_bounds) & (points <= upper_bounds)).all(axis=2)
    assert sorted(rules.leaf_no) == list(range(1, len(rules) + 1)) and len(rules) <= 32
    assert (in_leaf.sum(axis=1) == 1).all()
    assert (in_leaf.sum(axis=0) == rules.students).all() and rules.students.min() > 0
    assert (rows.label.to_numpy() @ in_leaf == rules.graduates).all()
    assert (rules.prediction == (2 * rules.graduates > rules.students)).all()
    if folder == "sample_dir":
        assert (
            accuracy(in_leaf @ rules.prediction, rows)
            >= brute_force.tree_accuracy(rows) - 0.03
        )


def test_feature_importance_ranks_predictive_feature_first(spark):
    noise = (
        np.random.default_rng(1).integers(10, 20, size=(600, len(FEATURES))).tolist()
    )
    rows = [dict(zip(FEATURES, values), student_id=i) for i, values in enumerate(noise)]
    rows = [row | {"target": "Graduate" if row["age"] < 14 else None} for row in rows]
    rows.append({"student_id": -1, "sem1_grade": float("nan")})
    ranking = graduation.forest_feature_importance(
        create_table_df(spark, "students", rows)
    ).collect()
    assert [row.importance_rank for row in ranking] == [1, 2, 3, 4]
    assert ranking[0].feature == "age" and ranking[0].importance > 0.8
    assert sum(row.importance for row in ranking) == pytest.approx(1)


def test_dropout_risk_matches_reference_fit(students, register):
    train = filter_finite_rows(register[register.target.isin(RESOLVED_OUTCOMES)])
    coefs = brute_force.logistic(to_matrix(train), train.target == "Dropout", 0.01)
    enrolled = register[register.target == "Enrolled"].set_index("student_id")
    results = {
        row.student_id: row
        for row in outcomes.enrolled_dropout_risk(students).collect()
    }
    scorable = filter_finite_rows(enrolled)
    expected = dict(
        zip(
            scorable.index,
            brute_force.predict_probabilities(to_matrix(scorable), coefs),
        )
    )
    assert sorted(results) == sorted(enrolled.index) and len(expected) < len(results)
    for student_id, row in results.items():
        if student_id in expected:
            assert row.dropout_risk == pytest.approx(expected[student_id], abs=0.001)
            assert row.at_risk == (row.dropout_risk > 0.5)
        else:
            assert (row.dropout_risk, row.at_risk) == (None, None)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_all_features_forest_scores_every_test_student(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = brute_force.register(data_dir)
    rows = rows[rows.target.isin(OUTCOMES)]
    train = rows[~rows.is_test]
    test = rows[rows.is_test]
    actual = outcomes.outcome_forest_all_features(
        read_students(spark, data_dir)
    ).toPandas()
    probabilities = to_matrix(actual, ["p_dropout", "p_enrolled", "p_graduate"])
    assert sorted(zip(actual.student_id, actual.target)) == sorted(
        zip(test.student_id, test.target)
    )
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert (actual.prediction.map(OUTCOMES.index) == probabilities.argmax(axis=1)).all()

    x_train, x_test = (
        np.nan_to_num(to_matrix(subset), posinf=0, neginf=0) for subset in (train, test)
    )
    baseline = brute_force.tree(
        x_train, one_hot(train.target.map(OUTCOMES.index), 3), x_test
    )
    baseline_accuracy = (
        baseline.argmax(axis=1) == test.target.map(OUTCOMES.index)
    ).mean()
    assert (
        actual.prediction == actual.target
    ).mean() >= baseline_accuracy - 0.02 - len(test) ** -0.5


def test_all_features_forest_is_invariant_to_category_code_order(spark):
    # Code n has 40 + n training rows, so there are no frequency ties between codes.
    codes = [code for code in range(30) for _ in range(40 + code)]
    test_ids = [i for i in range(3000) if brute_force.hash_key(i) % 10_000 >= 8_000]
    train_ids = sorted(set(range(3000)) - set(test_ids))

    def fit_and_score(recode):
        rows = [
            {
                "student_id": i,
                "father_occupation": recode(code),
                "target": OUTCOMES[code // 10],
            }
            for i, code in [*zip(train_ids, codes), *zip(test_ids, range(30))]
        ]
        return outcomes.outcome_forest_all_features(
            create_table_df(spark, "students", rows)
        ).collect()

    original = fit_and_score(lambda code: code)
    recoded = fit_and_score(lambda code: code * 7919 % 101)
    assert_same_rows(recoded, original)
    assert all(row.prediction == row.target for row in recoded)


def test_all_features_forest_learns_from_rare_categories(spark):
    # The first 31 of the 91 codes are ten times as frequent and do not predict the outcome.
    codes = [*range(31)] * 10 + [*range(31, 91)]
    rows = [
        {"student_id": i, "mother_occupation": code}
        | {"target": OUTCOMES[(code if code > 30 else i) % 3]}
        for i, code in enumerate(codes * 33)
    ]
    actual = outcomes.outcome_forest_all_features(
        create_table_df(spark, "students", rows)
    ).collect()
    rare_code_rows = [
        row for row in actual if rows[row.student_id]["mother_occupation"] > 30
    ]
    assert len(rare_code_rows) > 300 and all(
        row.prediction == row.target for row in rare_code_rows
    )


def test_forest_is_independent_of_input_partitioning(spark, tiny_dir):
    students = read_students(spark, tiny_dir)
    original_df, repartitioned_df = map(
        graduation.forest_feature_importance, (students, students.repartition(9))
    )
    assert_same_rows(original_df.collect(), repartitioned_df.collect())


@pytest.mark.parametrize(
    "name",
    [
        "outcome_softmax_job",
        "graduation_bayes_job",
        "model_comparison",
        "tree_leaf_rules",
        "logistic_penalty_path",
        "logistic_cross_validation",
        "enrolled_dropout_risk",
        "outcome_forest_all_features",
        "saved_model_scoring",
    ],
)
def test_training_on_empty_input_raises_value_error(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no usable rows"):
        all_queries()[name](spark, empty_dir)
