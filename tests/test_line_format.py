"""Fuzz test of the line parser against a reference parser, using synthetic malformed lines."""

import math
import random
import re

import pytest

from tassel.schema import RECORD_TYPES
from tassel.sources.lines import parse_lines
from tests.support.plans import settings
from tests.support.tables import HEADER, make_student_lines, create_table_df

FUZZ_TOKENS = [
    *"0123456789" * 2,
    *'+-..eE";, \t\r\n\0#\\dfx٣',
    "NaN",
    "Inf",
    "e308",
    "9" * 9,
]
INTEGER = re.compile("[+-]?[0-9]+")
DOUBLE_PATTERN = re.compile("[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN")
INTEGER_BOUNDS = {"int": 2**31, "bigint": 2**63}


def parse_field(text, data_type):
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1]
    if not text or data_type == "string":
        return text or None
    if data_type == "double" and DOUBLE_PATTERN.fullmatch(text):
        return float(text) if math.isfinite(float(text)) else None
    if (
        data_type in INTEGER_BOUNDS
        and INTEGER.fullmatch(text)
        and -INTEGER_BOUNDS[data_type] <= int(text) < INTEGER_BOUNDS[data_type]
    ):
        return int(text)
    raise ValueError(text)


def parse_line(text):
    """Parse a data line into its kind, rejection reason and field values."""
    fields = text.split(";")
    null_values = [None] * 18
    values = []
    if len(fields) != 18:
        return "wrong_width", f"expected 18 fields, found {len(fields)}", *null_values
    for field, (name, data_type) in zip(fields, RECORD_TYPES.items()):
        try:
            values.append(parse_field(field, data_type))
        except ValueError:
            return "bad_values", f"{name} is not a valid {data_type}", *null_values
    if values[0] is None:
        return "bad_values", "student_id is missing", *null_values
    return "record", None, *values


def fuzzed_line(rng):
    fields = [str(rng.randint(0, 99)) for _ in range(18)]
    for position in rng.sample(range(18), rng.randint(1, 2)):
        text = "".join(rng.choices(FUZZ_TOKENS, k=rng.randint(0, 4)))
        fields[position] = rng.choice([text, text, f'"{text}"'])
    return ";".join(fields)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parser_matches_reference_on_fuzzed_lines(spark, ansi):
    rng = random.Random(ansi)
    raw_lines = [fuzzed_line(rng) for _ in range(20_000)]
    raw_lines += [
        "1;1;1;0." + "3" * 50_000 + ";" * 14,
        ";" * 30_000,
        "1;" * 17 + "x" * 100_000,
    ]
    lines_df = create_table_df(
        spark, "student_lines", make_student_lines([HEADER, *raw_lines])
    ).repartition(4)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = parse_lines(lines_df).where("line_no > 1")
        rows = parsed_df.select("line_text", "kind", "reason", *RECORD_TYPES).collect()
    assert len(rows) == len(raw_lines)
    assert sum(row.kind == "record" for row in rows) > len(rows) / 5
    for text, *actual in rows:
        assert tuple(actual) == parse_line(text), text
