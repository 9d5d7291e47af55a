"""Synthetic students whose features predict their outcomes, with some edge-case rows."""

import math
import random

from tassel.schema import CATEGORY_CODES, DROPOUT, ENROLLED, FEATURES, GRADUATE
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.tables import HEADER, make_student_lines, line_text

NUM_STUDENTS = 4000
EDGE_CASE_RATE = 0.02
EDGE_CASE_GRADES = [None, math.nan, math.inf, -math.inf, -0.0]
EDGE_CASE_AGES = [None, -1, 118]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    students = [
        _inject_edge_cases(rng, _generate_student(rng, student_id))
        for student_id in range(NUM_STUDENTS)
    ]
    lines = [line_text(**student).replace(";nan;", ";NaN;") for student in students]
    duplicate_and_invalid_lines = [
        *lines[:40],
        *lines[:1] * 40,
        "",
        HEADER,
        "1;2;3",
        line_text(age=19),
    ]
    line_rows = make_student_lines([HEADER, *lines]) + make_student_lines(
        [HEADER, *duplicate_and_invalid_lines], file_id=2
    )
    return {"students": students, "student_lines": line_rows}


def _generate_student(rng: random.Random, student_id: int) -> dict:
    ability = rng.gauss(0, 1)
    age = 18 + int(rng.expovariate(0.25))
    grades = [round(12.5 + ability + rng.gauss(0, 0.6), 2) for _ in range(2)]
    outcome_score = ability - (age - 21) / 15 + rng.gauss(0, 0.5)
    return {
        "student_id": student_id,
        "school_id": rng.choice([1, rng.randint(2, 30), rng.randint(2, 30)]),
        **{name: rng.randint(0, 40) for name in CATEGORY_CODES},
        "admission_grade": round(127 + 6 * ability + rng.gauss(0, 10), 1),
        "age": age,
        "sem1_grade": grades[0] if grades[0] > 11.3 else 0.0,
        "sem2_grade": grades[1] if grades[1] > 11.8 else 0.0,
        "target": (
            GRADUATE
            if outcome_score > -0.1
            else ENROLLED if outcome_score > -0.6 else DROPOUT
        ),
    }


def _inject_edge_cases(rng: random.Random, student: dict) -> dict:
    edge_cases = dict.fromkeys(FEATURES, EDGE_CASE_GRADES) | {
        "age": EDGE_CASE_AGES,
        "target": EDGE_CASE_TEXTS,
    }
    columns_to_corrupt = [name for name in edge_cases if rng.random() < EDGE_CASE_RATE]
    return student | {name: rng.choice(edge_cases[name]) for name in columns_to_corrupt}
