"""Tests for saved and exported models, covering large models and floating-point edge cases."""

import pytest

from tassel.models import portable
from tassel.models.classifiers import (
    fit_naive_bayes,
    load_model,
    save_model,
    score_binary,
)
from tassel.models.coefficients import score_with_coefficients, terms_table
from tassel.models.stored_trees import score_with_trees
from tassel.queries.catalog import all_queries
from tassel.runtime import create_local_df
from tests.support.compare import assert_matches_definition


def test_scoring_handles_products_that_overflow_with_opposite_signs(spark):
    values = [(1e308, 9e307), (9e307, 1e308), (1e308, 1e308)]
    df = create_local_df(spark, values, "a double, b double")
    terms_df = terms_table(spark, "huge", ["a", "b"], [0.0, 1e300, -1e300])
    scored_df = score_with_coefficients(df, terms_df, ["a", "b"]).select(
        "probability", "prediction"
    )
    assert scored_df.collect() == [(1.0, 1.0), (0.0, 0.0), (0.5, 0.0)]


@pytest.mark.parametrize(
    "name",
    ["score_with_coefficients", "score_with_stored_trees", "stream_request_scoring"],
)
def test_models_too_large_to_inline_produce_same_scores(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(portable, "MAX_CONSTANT_ROWS", 3)
    assert portable.collect_if_small(spark.range(4)) is None
    assert_matches_definition(
        all_queries()[name](spark, awkward_dir), awkward_dir, name
    )


def test_scoring_handles_forest_with_over_200k_nodes(spark):
    # Each depth-10 tree does a binary search over the integers 0-1023 and predicts x / 1024.
    ids_df = spark.range(100 * 2047)
    nodes_df = ids_df.selectExpr("int(id / 2047) tree_no", "int(id % 2047 + 1) node_no")
    nodes_df = nodes_df.selectExpr(
        "*",
        "'large' AS model_name",
        "if(node_no < 1024, 'x', NULL) AS feature",
        "(node_no + 0.5D) * pow(2, 11 - length(bin(node_no))) - 1024.5 AS threshold",
        "node_no / 1024 - 1 AS leaf_value",
    )
    df = create_local_df(spark, [(0,), (333,), (1023,)], "x int")
    scored_df = score_with_trees(df, nodes_df, ["x"], ["x"]).select(
        "x", "votes", "probability"
    )
    assert sorted(scored_df.collect()) == [(x, 100, x / 1024) for x in (0, 333, 1023)]


def test_signed_zeros_share_bucket_in_reloaded_model(spark, tmp_path):
    df = create_local_df(
        spark, [(-1.0, 0.0), (-0.0, 1.0), (0.0, 1.0)], "x double, label double"
    )
    save_model(fit_naive_bayes(df, ["x"], edges={"x": [0.0]}), f"{tmp_path}/model")
    scored_df = score_binary(load_model(f"{tmp_path}/model"), df)
    assert [row.x_bucket for row in scored_df.collect()] == [0, 1, 1]
