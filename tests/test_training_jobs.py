"""Test the training jobs, from raw lines to saved models, against brute-force reference fits."""

import json

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tassel.jobs import training
from tassel.jobs.load import load_student_files
from tassel.jobs.request_model import run_outcome_scoring, run_request_scoring
from tassel.models.classifiers import load_model, score, score_binary
from tassel.models.coefficients import score_with_coefficients
from tassel.models.stored_trees import score_with_trees
from tassel.plans.graduation import CLASSIFIERS
from tassel.plans.outcomes import ENTRY_FEATURES
from tassel.plans.scoring import get_scorable_requests
from tassel.queries.catalog import all_queries
from tassel.schema import FEATURES, OUTCOMES
from tassel.sources.tables import read_table, table_path
from tests.support import brute_force
from tests.support.brute_force import filter_finite_rows, to_matrix
from tests.support.compare import assert_same_rows, read_json_lines
from tests.support.tables import HEADER, make_student_lines, line_text, write_tables


@pytest.fixture(scope="module")
def delivery(spark, training_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("delivery"))
    return load_student_files(
        spark, table_path(training_dir, "student_lines"), output_dir
    )


@pytest.fixture(scope="module")
def records(training_dir):
    return brute_force.load_labelled_records(training_dir)


@pytest.fixture(scope="module")
def runs(delivery, tmp_path_factory):
    output_dirs = {name: tmp_path_factory.mktemp(name) for name in CLASSIFIERS}
    return {
        name: (
            training.train_graduation_model(delivery, str(output_dir), name),
            output_dir,
        )
        for name, output_dir in output_dirs.items()
    }


@pytest.fixture(scope="module")
def scored(runs):
    return {name: run.scored.toPandas() for name, (run, _) in runs.items()}


@pytest.fixture(scope="module")
def requests(spark, tiny_dir):
    return get_scorable_requests(read_table(spark, tiny_dir, "score_requests"))


def write_student_lines(directory, targets):
    lines = [
        line_text(student_id=i, target=target, **dict.fromkeys(FEATURES, 10 + i % 7))
        for i, target in enumerate(targets)
    ]
    data_dir = write_tables(
        directory, student_lines=make_student_lines([HEADER, *lines])
    )
    return table_path(data_dir, "student_lines")


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_every_usable_record_is_scored_in_expected_split(scored, records, name):
    columns = ["student_id", *FEATURES, "is_test", "label"]
    actual = scored[name]
    expected = filter_finite_rows(records).astype({"age": int})
    assert_same_rows(
        actual[columns].itertuples(False), expected[columns].itertuples(False)
    )
    assert (actual.prediction == (actual.probability > 0.5)).all()
    assert actual.groupby(list(FEATURES)).probability.nunique().max() == 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_summary_matches_input_counts_and_mllib_metrics(
    spark, runs, records, delivery, name
):
    run, output_dir = runs[name]
    summary = json.loads((output_dir / "summary.json").read_text())
    assert summary == run.summary
    assert summary["used_records"] == len(filter_finite_rows(records))
    assert summary["used_records"] + summary["unusable_records"] == len(records)
    assert (
        summary["unusable_records"]
        == spark.read.parquet(f"{output_dir}/unusable_records").count()
    )
    assert summary["malformed_lines"] == delivery.quarantine.count() > 0
    assert summary["test_rows"] == filter_finite_rows(records).is_test.sum()
    test = run.scored.where("is_test").select("label", "prediction")
    for summary_key, mllib_metric in [("accuracy", "accuracy"), ("weighted_f1", "f1")]:
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_metric)
        assert summary[summary_key] == pytest.approx(evaluator.evaluate(test))


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_saved_model_reproduces_job_scores_from_raw_columns(runs, name):
    run, output_dir = runs[name]
    rescored = score_binary(
        load_model(f"{output_dir}/model"), run.scored.select(*FEATURES)
    )
    columns = [*FEATURES, "probability", "prediction"]
    assert_same_rows(
        rescored.select(columns).collect(), run.scored.select(columns).collect()
    )


def test_logistic_model_is_close_to_reference_fit(scored, runs):
    rows = scored["logistic"]
    train = rows[~rows.is_test]
    reference_fit = brute_force.logistic(
        to_matrix(train), train.label, penalty=0.3, l1_share=0.8
    )
    assert (
        np.abs(
            rows.probability
            - brute_force.predict_probabilities(to_matrix(rows), reference_fit)
        ).mean()
        < 0.01
    )
    assert load_model(f"{runs['logistic'][1]}/model").stages[-1].getMaxIter() == 10


def test_tree_leaf_probability_equals_mean_training_label(scored):
    train = scored["tree"][~scored["tree"].is_test]
    leaf_means = train.groupby("probability").label.mean()
    assert len(leaf_means) <= 32
    assert leaf_means.to_numpy() == pytest.approx(leaf_means.index.to_numpy())


@pytest.mark.parametrize("name", ["tree", "forest"])
def test_tree_models_are_nearly_as_accurate_as_exact_split_tree(scored, name):
    train = scored[name][~scored[name].is_test]
    assert (train.prediction == train.label).mean() >= brute_force.tree_accuracy(
        train
    ) - 0.03


def test_naive_bayes_matches_closed_form_on_quintiles_of_all_records(scored):
    rows = scored["bayes"]
    buckets = brute_force.quintile_buckets(to_matrix(rows), to_matrix(rows))
    assert (to_matrix(rows, [f"{name}_bucket" for name in FEATURES]) == buckets).all()
    expected = brute_force.bayes(
        buckets[~rows.is_test], rows.label[~rows.is_test], buckets
    )
    assert rows.probability.to_numpy() == pytest.approx(expected, rel=1e-9)


def test_softmax_is_close_to_reference_fit_and_persists_labels(
    delivery, records, tmp_path
):
    run = training.train_outcome_softmax(delivery, str(tmp_path))
    actual = run.scored.toPandas()
    usable = filter_finite_rows(records[records.target.isin(OUTCOMES)], ENTRY_FEATURES)
    labels = list(usable.target.value_counts().index)
    train = usable[~usable.is_test]
    x_train, x_test = (to_matrix(rows, ENTRY_FEATURES) for rows in (train, actual))
    expected = brute_force.softmax(
        x_train, train.target.map(labels.index), 0.01, x_test
    )
    probabilities = to_matrix(actual, ["p0", "p1", "p2"])
    assert sorted(actual.student_id) == sorted(usable[usable.is_test].student_id)
    assert (actual.label == actual.target.map(labels.index)).all()
    assert np.abs(probabilities - expected).max() < 0.005
    assert (actual.prediction == probabilities.argmax(axis=1)).all()
    assert run.summary["accuracy"] == pytest.approx(
        (actual.prediction == actual.label).mean()
    )

    model = load_model(f"{tmp_path}/model")
    assert model.stages[0].labels == labels == run.summary["labels"]
    unlabelled = score(model, run.scored.select(*ENTRY_FEATURES))
    assert sorted(row.prediction for row in unlabelled.collect()) == sorted(
        actual.prediction
    )


def test_saved_softmax_returns_outcome_probabilities_per_request(spark, sample_dir):
    actual = all_queries()["outcome_scoring_job"](spark, sample_dir).toPandas()
    records = brute_force.load_labelled_records(sample_dir)
    train = filter_finite_rows(
        records[records.target.isin(OUTCOMES) & ~records.is_test], ENTRY_FEATURES
    )
    x_train, x_requests = (to_matrix(rows, ENTRY_FEATURES) for rows in (train, actual))
    expected = brute_force.softmax(
        x_train, train.target.map(OUTCOMES.index), 0.01, x_requests
    )
    probabilities = to_matrix(actual, ["p_dropout", "p_enrolled", "p_graduate"])
    requests = filter_finite_rows(
        read_table(spark, sample_dir, "score_requests").toPandas(), ENTRY_FEATURES
    )
    assert sorted(actual.request_id) == sorted(set(requests.request_id))
    assert np.abs(probabilities - expected).max() < 0.005
    assert (
        actual.predicted_outcome.map(OUTCOMES.index) == probabilities.argmax(axis=1)
    ).all()


def test_scoring_jobs_reject_incompatible_models(spark, tiny_dir, tmp_path):
    lines_path = write_student_lines(tmp_path / "in", [*OUTCOMES] * 20)
    training.run_softmax_training(spark, lines_path, f"{tmp_path}/three")
    training.run_graduation_training(spark, lines_path, f"{tmp_path}/two", "bayes")
    requests_path = table_path(tiny_dir, "score_requests")
    output_dir = str(tmp_path)
    with pytest.raises(ValueError, match="has 3 classes"):
        run_request_scoring(spark, requests_path, output_dir, f"{tmp_path}/three/model")
    with pytest.raises(ValueError, match="does not name its outcomes"):
        run_outcome_scoring(spark, requests_path, output_dir, f"{tmp_path}/two/model")


def test_exported_coefficients_reproduce_model_probabilities(
    spark, training_dir, runs, requests, tmp_path
):
    lines_path = table_path(training_dir, "student_lines")
    terms = training.run_model_export(spark, lines_path, str(tmp_path))
    assert [row["term"] for row in read_json_lines(tmp_path / "export")] == [
        "intercept",
        *FEATURES,
    ]
    expected = score_binary(load_model(f"{runs['logistic'][1]}/model"), requests)
    columns = ["request_id", "probability", "prediction"]
    actual = score_with_coefficients(requests, terms, FEATURES)
    assert_same_rows(
        actual.select(columns).collect(), expected.select(columns).collect()
    )


@pytest.mark.parametrize("name", ["tree", "forest"])
def test_exported_nodes_reproduce_model_probabilities(spark, runs, requests, name):
    model = load_model(f"{runs[name][1]}/model")
    nodes = training.MODEL_EXPORTERS[name](spark, model, name)
    actual = score_with_trees(requests, nodes, "request_id", FEATURES)
    columns = ["request_id", "probability"]
    expected = score_binary(model, requests)
    assert_same_rows(
        actual.select(columns).collect(), expected.select(columns).collect()
    )


def test_exported_forest_holdout_accuracy_is_close_to_reference(
    spark, learnable_dir, tmp_path
):
    lines_path = table_path(learnable_dir, "student_lines")
    nodes = training.run_model_export(spark, lines_path, str(tmp_path), "forest")
    assert {row["tree_no"] for row in read_json_lines(tmp_path / "export")} == set(
        range(1, 21)
    )

    rows = filter_finite_rows(brute_force.load_labelled_records(learnable_dir))
    train = rows[~rows.is_test]
    test = rows[rows.is_test].drop_duplicates("student_id")
    features_df = spark.createDataFrame(test[["student_id", *FEATURES]].astype(float))
    scores = score_with_trees(features_df, nodes, "student_id", FEATURES).select(
        "student_id", "prediction"
    )
    accuracy = (test.student_id.map(dict(scores.collect())) == test.label).mean()
    reference_accuracy = ((brute_force.forest(train, test) > 0.5) == test.label).mean()
    assert accuracy == pytest.approx(reference_accuracy, abs=0.02)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_model_trained_without_graduates_predicts_only_negative_class(
    spark, tmp_path, name
):
    lines_path = write_student_lines(tmp_path / "in", ["Dropout", None] * 40)
    run = training.run_graduation_training(
        spark, lines_path, str(tmp_path / "out"), name
    )
    assert {row.prediction for row in run.scored.collect()} == {0.0}


def test_exported_model_trained_only_on_graduates_returns_probability_one(
    spark, requests, tmp_path
):
    lines_path = write_student_lines(tmp_path / "in", ["Graduate"] * 30)
    terms = training.run_model_export(spark, lines_path, str(tmp_path / "out"))
    scores = score_with_coefficients(requests, terms, FEATURES)
    assert {row.probability for row in scores.collect()} == {1.0}


def test_softmax_assigns_zero_probability_to_unseen_class(spark, tmp_path):
    lines_path = write_student_lines(tmp_path / "in", ["Graduate", "Dropout"] * 40)
    run = training.run_softmax_training(spark, lines_path, str(tmp_path / "out"))
    assert run.summary["labels"] == ["Dropout", "Graduate"]
    assert {row.p2 for row in run.scored.collect()} == {0.0}


def test_rerun_overwrites_saved_model(spark, tmp_path):
    lines_path = write_student_lines(tmp_path / "in", ["Graduate", "Dropout"] * 20)
    output_dir = str(tmp_path / "out")
    for name in ("bayes", "tree"):
        training.run_graduation_training(spark, lines_path, output_dir, name)
    assert len(load_model(f"{output_dir}/model").stages) == 2


def test_training_without_usable_records_raises(spark, tmp_path):
    lines_path = write_student_lines(tmp_path / "in", [])
    with pytest.raises(ValueError, match="no usable rows"):
        training.run_graduation_training(
            spark, lines_path, str(tmp_path / "out"), "tree"
        )
