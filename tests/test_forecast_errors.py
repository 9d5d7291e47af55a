"""Tests for forecast errors by student group: edge cases, shuffle width and join skew."""

import re

from tassel.plans.forecasts import COMPARED_ATTRIBUTES, forecast_errors_by_group
from tests.support.compare import assert_same_rows
from tests.support.plans import get_final_plan, get_query_plan, settings
from tests.support.tables import create_table_df


def test_student_side_shuffles_only_join_key_and_one_column(spark):
    students = create_table_df(
        spark, "students", [{"student_id": 1, "target": "Dropout"}]
    )
    forecasts = create_table_df(
        spark, "forecasts", [{"student_id": 1, "predicted": "Dropout"}]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            forecast_errors_by_group(forecasts, students), "formatted"
        )
    shuffle_widths = re.findall(
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\(student_id", plan
    )
    assert shuffle_widths == ["2", "3"]


def test_edge_case_outcomes_codes_and_ids_are_compared_exactly(spark):
    # The misspelt outcomes are intentional synthetic test data.
    student_rows = [
        *[(1, -7, "Dropout")] * 2,
        (2, None, "D"),
        (3, 2**31 - 1, "1,,Dropout,"),
        (4, 0, ""),
        (5, 5, None),
        (None, 6, "Dropout"),
    ]
    forecast_rows = [
        *[(1, 1, "Dropout")] * 2,
        (2, 1, "D"),
        (3, 2, "Dropout"),
        (4, 2, "D"),
        (4, 2, "=D"),
        (5, 3, "1,,Dropout,"),
        (None, 4, ""),
        (6, 4, None),
        (7, 5, "Dropout"),
        (8, None, "Dropout"),
    ]
    students = [
        dict(zip(("student_id", "gender", "target"), row)) for row in student_rows
    ]
    forecasts = [
        dict(zip(("forecast_id", "student_id", "predicted"), row))
        for row in forecast_rows
    ]
    errors = forecast_errors_by_group(
        create_table_df(spark, "forecasts", forecasts),
        create_table_df(spark, "students", students),
    )
    assert dict(errors.dtypes)["code"] == "int"
    assert_same_rows(
        errors.collect(),
        [
            (None, "gender", -7, 4, 0.5, 0.5, None),
            (None, "gender", None, 3, 1 / 3, None, 1 / 3),
            (None, "gender", 2**31 - 1, 1, 1.0, None, 0.0),
            (None, "gender", 0, 1, 1.0, None, 0.0),
            (None, "scholarship", None, 9, 5 / 9, 0.5, 0.2),
            (None, "marital_status", None, 9, 5 / 9, 0.5, 0.2),
        ],
    )


def test_hot_student_key_triggers_skew_join(spark):
    attribute_exprs = [f"1 AS {name}" for name in COMPARED_ATTRIBUTES]
    students = spark.range(20_000).selectExpr(
        "id AS student_id", "'Dropout' AS target", *attribute_exprs
    )
    forecasts = spark.range(60_000).selectExpr(
        "id AS forecast_id",
        "if(id % 5 = 0, 7, id) AS student_id",
        "md5(string(id)) AS forecaster",
        "'Dropout' AS predicted",
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            forecast_errors_by_group(forecasts, students)
        )
