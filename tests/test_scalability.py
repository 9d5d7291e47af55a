"""Query plan properties that matter at scale but cannot be verified from small results."""

import re
import subprocess
import sys
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tassel.kernels import comoments, logistic
from tassel.models import stored_trees
from tassel.plans.forecasts import forecast_metrics
from tassel.plans.scoring import tree_request_scores, tree_score_explanations
from tassel.queries.catalog import all_queries
from tassel.runtime import new_scratch_path, get_checkpoint_dir
from tassel.schema import FEATURES
from tassel.sources.lines import parse_lines, records_of
from tassel.sources.tables import read_table
from tests.support.plans import get_final_plan, get_query_plan, settings

QUERIES = all_queries()


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("dropout_by_admission_grade", "admission_grade:double,target:string"),
        ("outcome_by_gender", "gender:int,target:string"),
        ("average_grade_by_units", "sem1_units:int,sem1_grade:double"),
        ("feature_text_to_numbers", "file_id:bigint,line_no:int,line_text:string"),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, name, columns):
    plan = get_query_plan(QUERIES[name](spark, tiny_dir), "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]


@pytest.mark.parametrize(
    "name",
    [
        "outcome_distribution",
        "dropout_risk_factors",
        "outcome_association_strength",
        "forecast_confusion_matrix",
    ],
)
def test_totals_reuse_exchange(spark, tiny_dir, name):
    assert "ReusedExchange" in get_final_plan(QUERIES[name](spark, tiny_dir))


def test_top_n_pushes_down_filter_and_limits_before_each_shuffle(spark, tiny_dir):
    plan = get_query_plan(
        QUERIES["at_risk_students_by_school"](spark, tiny_dir), "formatted"
    )
    assert re.search(r"PushedFilters: .*EqualTo\(target,Enrolled\)", plan)
    assert len(re.findall(r"row_number\(\), \d+, Partial", plan)) == 2


@pytest.mark.parametrize("name", ["score_with_coefficients", "score_with_stored_trees"])
def test_scoring_shuffles_only_for_deduplication(spark, tiny_dir, name):
    plan = get_query_plan(QUERIES[name](spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Cartesian|Python|from_json", plan)


@pytest.mark.parametrize(
    ("variants", "shuffle_partitions"), [(1, "4"), (16, "4"), (16, "20")]
)
def test_scores_per_task_are_bounded(spark, monkeypatch, variants, shuffle_partitions):
    monkeypatch.setattr(stored_trees, "SCORES_PER_TASK", 200 * variants, raising=False)
    feature_exprs = [f"double(id % 20) AS {name}" for name in FEATURES]
    requests = spark.range(2000).selectExpr("3 * id AS request_id", *feature_exprs)
    nodes = spark.range(6).selectExpr(
        "string(id div 3) AS model_name",
        "0 AS tree_no",
        "int(id % 3 + 1) AS node_no",
        "if(id % 3 = 0, 'age', NULL) AS feature",
        "9.5D AS threshold",
        "id % 3 / 2 AS leaf_value",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        if variants == 1:
            scores = tree_request_scores(requests, nodes)
        else:
            scores = tree_score_explanations(requests, nodes, students=requests)
        rows = scores.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.probability for row in rows) == {0.5: 2000, 1.0: 2000}
    assert max(Counter(row.task for row in rows).values()) < 300


def test_filtering_parsed_lines_parses_csv_once(spark, tiny_dir):
    records = records_of(parse_lines(read_table(spark, tiny_dir, "student_lines")))
    assert get_query_plan(records, "formatted").count("from_csv(") == 1


def test_forecast_metrics_uses_skew_join_for_hot_key(spark):
    students = spark.range(20_000).selectExpr("id AS student_id", "'Dropout' AS target")
    forecasts = spark.range(60_000).selectExpr(
        "id AS forecast_id",
        "if(id % 3 = 0, 7, id) AS student_id",
        "md5(string(id)) AS forecaster",
        "'Dropout' AS predicted",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(forecast_metrics(forecasts, students))


def test_task_functions_unpickle_without_importing_package(tmp_path):
    tasks = [
        comoments.task_moments,
        partial(logistic.probe_blocks, {}),
        logistic.fit_in_memory,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tassel' not in sys.modules"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True, timeout=120
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_scratch_path(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
