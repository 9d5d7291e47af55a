"""Small synthetic tables, deliberately corrupted so that edge-case values are common."""

import math
import random

from tassel.schema import FEATURES, MEASURE_TYPES, OUTCOMES, RECORD_TYPES
from tests.support.tables import (
    HEADER,
    make_change_record,
    make_student_lines,
    hours_after_start,
    line_text,
)

EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.7,
    1e-9,
    3e9,
    -7e11,
]
EDGE_CASE_INTS = [None, 0, -1, 9999, 2**31 - 1, -(2**31)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "dropout",
    "Graduate ",
    "Graduáte",
    'a "b" \\ c',
    "～",
    "😀",
    "null",
]
EDGE_CASE_FIELDS = [
    *[
        "NaN",
        "nan",
        "-NaN",
        "+NaN",
        "NaNa",
        "Infinity",
        "-inf",
        "1e999",
        "-1E+999",
        "1e-999",
    ],
    *[
        "12,5",
        "n/a",
        "19.0",
        "19.",
        ".5",
        ".",
        "+",
        "-",
        "+7",
        "-0",
        "007",
        "1e2",
        "1e",
        "e5",
    ],
    *[
        "1.2.3",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        " 12",
        "12 ",
        "\t3",
        "3\n",
        "٣",
        "１２",
        " ",
        "1-2",
    ],
    *["2147483647", "2147483648", "-2147483648", "9223372036854775808", "9" * 400],
    *['"12"', '""', '"', '"12', '""12""', '" 12 "', '"NaN"', "\ufeff1"],
]
EDGE_CASE_PROBABILITIES = [
    None,
    math.nan,
    -0.1,
    55.0,
    math.inf,
    0.0,
    -0.0,
    1.0,
    0.07,
    0.1 + 0.2,
    0.29,
    0.3,
    0.57,
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    students = [
        _generate_student(rng) | {"student_id": student_id}
        for student_id in range(-5, 400)
    ]
    return {
        "students": students,
        "student_lines": _generate_lines(rng),
        "student_changes": _add_duplicates(rng, _generate_changes(rng)),
        "score_requests": _add_duplicates(rng, _generate_requests(rng)),
        "forecasts": _add_duplicates(rng, _generate_forecasts(rng)),
        "model_terms": _generate_model_terms(),
        "model_nodes": _generate_tree_nodes(),
    }


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_student(rng: random.Random) -> dict:
    row = {
        name: (
            _maybe_edge_case(rng, EDGE_CASE_INTS, rng.randint(1, 4))
            if dtype == "int"
            else _maybe_edge_case(rng, EDGE_CASE_DOUBLES, rng.randint(100, 140) / 10)
        )
        for name, dtype in MEASURE_TYPES.items()
    }
    return row | {
        "school_id": rng.choice([None, 1, 1, 1, 1, 2, 3, rng.randint(4, 40)]),
        "cohort_year": rng.choice([None, -32768, 2012, 2013, 2014, 2017, 32767]),
        "inflation_rate": None,
        "gdp": 0.1,
        "target": _maybe_edge_case(rng, EDGE_CASE_TEXTS, rng.choice(OUTCOMES), 0.25),
    }


def _generate_lines(rng: random.Random) -> list[dict]:
    def make_line(**fields) -> str:
        row = {
            name: value
            for name, value in _generate_student(rng).items()
            if value == value
        }
        row = {
            name: value
            for name, value in row.items()
            if value not in (math.inf, -math.inf)
        }
        return line_text(**row | {"student_id": rng.randint(1, 300)} | fields)

    columns = ("student_id", "age", "admission_grade", "gdp", "target")
    quoted = [
        ";".join(f'"{field}"' for field in make_line().split(";")) for _ in range(20)
    ]
    malformed = [
        "",
        " ",
        '""',
        ";" * 17,
        ";" * 18,
        make_line() + ";",
        make_line()[:30],
        HEADER,
    ]
    files = [
        ["\ufeff" + HEADER, *[make_line() for _ in range(250)]],
        ['\ufeff"a";"";;"b"c', *quoted, *quoted[:3], *malformed, make_line() * 200],
        [HEADER + ";extra"],
        [make_line(), make_line(target='"a;b"'), make_line(target="two\nlines")],
        ["", ""],
        *[
            [HEADER, *[make_line(**{name: field}) for name in columns]]
            for field in EDGE_CASE_FIELDS
        ],
    ]
    rows = [
        row
        for file_id, lines in enumerate(files)
        for row in make_student_lines(lines, file_id, rng.choice([None, 1, 2]))
    ]
    headerless_rows = make_student_lines(
        [HEADER, line_text(**dict.fromkeys(RECORD_TYPES, 1))], file_id=900
    )[1:]
    return rows + headerless_rows


def _generate_changes(rng: random.Random) -> list[dict]:
    return [
        make_change_record(
            change_id,
            student_id=rng.choice([7, rng.randint(0, 60), rng.randint(380, 420)]),
            at=rng.randint(0, 12),
            op=rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            **_generate_student(rng),
        )
        for change_id in range(400)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    return [
        {
            name: value
            for name, value in _generate_student(rng).items()
            if name in FEATURES
        }
        | {"request_id": request_id, "received_at": hours_after_start(request_id)}
        | {
            "requested_at": _maybe_edge_case(
                rng, [None], hours_after_start(rng.randint(0, 72))
            )
        }
        for request_id in range(200)
    ]


def _generate_forecasts(rng: random.Random) -> list[dict]:
    return [
        {
            "forecast_id": forecast_id,
            "student_id": rng.choice(
                [None, 7, rng.randint(0, 450), rng.randint(0, 450)]
            ),
            "forecaster": _maybe_edge_case(
                rng, ["Tutor", "", f"once {forecast_id}"], "tutor", 0.4
            ),
            "predicted": _maybe_edge_case(rng, EDGE_CASE_TEXTS, rng.choice(OUTCOMES)),
            "graduate_chance": _maybe_edge_case(
                rng, EDGE_CASE_PROBABILITIES, rng.randint(0, 100) / 100, 0.4
            ),
            "made_at": _maybe_edge_case(
                rng, [None], hours_after_start(rng.randint(0, 72))
            ),
            "received_at": hours_after_start(forecast_id),
        }
        for forecast_id in range(900)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _generate_model_terms() -> list[dict]:
    models = {
        "plain": {
            "intercept": -3.0,
            "age": -0.25,
            "sem1_grade": 0.125,
            "sem2_grade": 0.25,
        },
        "steep": {"admission_grade": -300.0, "sem2_grade": 290.0},
        "broken": {
            "intercept": math.nan,
            "age": math.inf,
            "Age": 5.0,
            "sem1_grade": 0.5,
        },
        "unrelated": {"height": 1.0},
    }
    return [
        {"model_name": name, "term": term, "coefficient": coefficient}
        for name, terms in models.items()
        for term, coefficient in terms.items()
    ]


def _generate_tree_nodes() -> list[dict]:
    def make_leaf(value):
        return None, None, value

    trees = {
        ("stump", 1): {1: make_leaf(0.5)},
        ("rootless", 1): {2: make_leaf(0.9)},
        ("forest", 1): {
            1: ("age", 2.0, None),
            2: make_leaf(0.25),
            3: ("sem1_grade", 12.0, 0.1),
        }
        | {4: make_leaf(0.0), 6: make_leaf(0.75)},
        ("forest", 2): {
            1: ("sem2_grade", 12.5, None),
            2: ("Age", 1.0, None),
            3: make_leaf(1.0),
        }
        | {4: make_leaf(0.5), 5: make_leaf(0.5), 0: make_leaf(0.3), -3: make_leaf(0.3)},
        ("forest", 3): {1: ("admission_grade", 11.0, None), 2: make_leaf(math.nan)}
        | {3: ("age", math.inf, None), 6: make_leaf(0.5)},
        ("deep", 1): {
            2**level: ("sem1_grade", 14 - level / 8, None) for level in range(30)
        }
        | {2**level + 1: make_leaf(level / 32) for level in range(1, 31)}
        | {2**30: ("age", 1.0, None)},
    }
    columns = ("model_name", "tree_no", "node_no", "feature", "threshold", "leaf_value")
    return [
        dict(zip(columns, (*tree_key, node_no, *node)))
        for tree_key, nodes in trees.items()
        for node_no, node in nodes.items()
    ]
