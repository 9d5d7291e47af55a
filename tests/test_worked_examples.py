"""One small, hand-calculated test case per analysis. All students and files are synthetic."""

from math import log, nan, sqrt

import pytest

from tassel.queries.catalog import all_queries
from tassel.schema import FEATURES
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    HEADER,
    make_change_record,
    make_student_lines,
    hours_after_start,
    line_text,
    write_tables,
)

FIELDS = ("student_id", "school_id", "cohort_year", "gender", *FEATURES, "target")
STUDENTS = [
    (1, 1, 2020, 0, 100.5, 20, 10.0, 10.0, "Dropout"),
    (2, 1, 2021, 0, 100.5, 20, 10.0, 11.0, "Enrolled"),
    (3, 1, 2021, 1, 130.5, 20, 16.0, 12.0, "Graduate"),
    (4, 2, 2021, 1, 100.5, 20, nan, 13.0, "Graduate"),
]
FORECASTS = [
    (1, 1, "Dropout", 0),
    (2, 2, "Graduate", 0),
    (3, 2, "Dropout", 12),
    (4, 9, "Dropout", 0),
]
NODES = [
    (1, "admission_grade", 110.0, None),
    (2, None, None, 0.2),
    (3, "sem1_grade", 12.0, None),
    (6, None, None, 0.4),
    (7, None, None, 1.0),
]

# Query name -> (filter condition, expected rows).
CASES = {
    "student_files_audit": ("true", [(1, 2, 2, 1, 1, 1, 3, 1)]),
    "student_files_column_types": (
        "file_id = 1 AND position IN (1, 5, 6)",
        [
            (1, 1, "student_id", "int", 3),
            (1, 5, "admission_grade", "string", 1),
            (1, 6, "age", "double", 3),
        ],
    ),
    "feature_text_to_numbers": (
        "file_id = 1 AND line_no > 4",
        [(1, 5, None, 20.0, None, None, 0), (1, 6, None, 19.5, None, None, 1)],
    ),
    "numeric_column_profile": (
        "column_name = 'sem1_grade'",
        [
            (
                "sem1_grade",
                12,
                "double",
                3,
                1,
                0,
                10.0,
                16.0,
                12.0,
                sqrt((4 + 4 + 16) / 2),
            )
        ],
    ),
    "distinct_category_values": (
        "column_name IN ('gender', 'scholarship') OR category = 'Graduate'",
        [
            ("gender", "0", 1),
            ("gender", "1", 2),
            ("scholarship", None, 1),
            ("target", "Graduate", 3),
        ],
    ),
    "graduation_correlation_ranking": (
        "feature = 'sem2_grade'",
        [("sem2_grade", 4, 2 / sqrt(5), 12.5, 10.5, 3)],
    ),
    "dropout_risk_factors": (
        "factor = 'gender' AND code = 0",
        [("gender", 0, 2, 1, 50.0, 2.0, 0.5 / sqrt(2 * 0.25 * 0.75))],
    ),
    "outcome_association_strength": (
        "factor = 'gender'",
        [("gender", 4, 2, 3, 4.0, 1.0)],
    ),
    "dropout_drilldown": (
        "NOT by_scholarship AND NOT by_marital_status",
        [
            (False, False, False, None, None, None, 4, 1, 25.0),
            (True, False, False, 0, None, None, 2, 1, 50.0),
            (True, False, False, 1, None, None, 2, 0, 0.0),
        ],
    ),
    "school_outcome_summary": (
        "true",
        [
            (1, 3, 75.0, 1, 1, 1, 100 / 3, 50.0, 12.0, 1.0),
            (2, 1, 25.0, 0, 0, 1, 0.0, 0.0, None, None),
        ],
    ),
    "school_expected_dropouts": (
        "true",
        [(1, 3, 1, 2 / 3, 2 / 3, 1.5), (2, 1, 0, 1 / 3, sqrt(2) / 3, 0.0)],
    ),
    "cohort_dropout_trend": (
        "school_id = 1",
        [(1, 2020, 1, 100.0, None, 100.0, None), (1, 2021, 2, 0.0, 100.0, 0.0, None)],
    ),
    "admission_vs_sem1_density": (
        "true",
        [(100, 10, 2, 1, 1, 0, 50.0), (130, 16, 1, 0, 0, 1, 0.0)],
    ),
    # The only bucket edge is 20. The bucket ratio is 1:5 for students and 2:1 for requests.
    "request_feature_drift": (
        "feature = 'age'",
        [("age", 2, 4, 1, (log(4) - log(2 / 5)) / 2)],
    ),
    "forecast_errors_by_group": (
        "attribute = 'gender'",
        [("tutor", "gender", 0, 3, 1 / 3, 0.0, 0.5)],
    ),
    "forecast_lead_time": ("true", [("tutor", "Dropout", 1, 1, 1, 1.5)]),
    "at_risk_students_by_school": ("true", [("plain", 1, 1, 2, -3 + 11 * 0.5)]),
    "outcome_transitions": (
        "true",
        [
            ("moved", "Enrolled", "Dropout", 1, 1),
            ("removed", "Dropout", None, 2, 2),
            ("ignored", None, None, 1, 1),
        ],
    ),
    # Marginal contribution if added first/second: admission_grade 0.2/0.8, sem1_grade 0/0.6.
    "request_score_explanations": ("true", [(1, "tree", 0.2, 1.0, 0.5, 0.0, 0.3, 0.0)]),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    valid_lines = [line_text(student_id=1, age=19), line_text(student_id=2, age=20)]
    malformed_line = line_text(student_id=3, age=19.5, admission_grade="n/a")
    node_fields = ("node_no", "feature", "threshold", "leaf_value")
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        students=[dict(zip(FIELDS, row)) for row in STUDENTS],
        student_lines=[
            *make_student_lines(
                [HEADER, "", "cut;short", *valid_lines, malformed_line]
            ),
            *make_student_lines([HEADER, valid_lines[0]], file_id=2),
        ],
        student_changes=[
            make_change_record(1, 2, at=60, op="delete"),
            *[make_change_record(2, 2, at=48, target="Dropout")] * 2,
            make_change_record(3, 1, at=1, op="delete"),
            make_change_record(4, 8, at=1, op="delete"),
        ],
        score_requests=[
            dict(zip(("request_id", *FEATURES), (1, 120.0, 19, 14.0, 11.0)))
        ]
        * 2,
        forecasts=[
            {
                "forecast_id": forecast_id,
                "student_id": student_id,
                "forecaster": "tutor",
            }
            | {"predicted": predicted, "made_at": hours_after_start(offset_hours)}
            for forecast_id, student_id, predicted, offset_hours in FORECASTS * 2
        ],
        model_terms=[
            {"model_name": "plain", "term": term, "coefficient": value}
            for term, value in {"intercept": -3.0, "sem2_grade": 0.5}.items()
        ],
        model_nodes=[
            dict(zip(node_fields, node), model_name="tree", tree_no=1) for node in NODES
        ],
    )


@pytest.mark.parametrize("name", CASES)
def test_worked_example(spark, data_dir, name):
    condition, expected = CASES[name]
    assert_same_rows(
        all_queries()[name](spark, data_dir).where(condition).collect(), expected
    )
