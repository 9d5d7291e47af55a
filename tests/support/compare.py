"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb

from tassel.queries.catalog import sql_definition
from tassel.sources.tables import TABLE_TYPES

DUCKDB_TO_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def run_sql_definition(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, sql_definition(name)).fetchall()


def assert_matches_definition(
    df, data_dir: str, name: str, ordered: bool = False
) -> None:
    """Assert that ``df`` matches the column names, types and rows of SQL definition ``name``."""
    expected = run_sql(data_dir, sql_definition(name))
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types)), (
        df.dtypes,
        expected.columns,
        types,
    )
    assert_same_rows(df.collect(), expected.fetchall(), ordered)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing doubles within a floating-point tolerance."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def read_json_lines(directory: Path) -> list[dict]:
    """Read the records from a directory of JSON Lines part files, in filename order."""
    part_files = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]


def nulls_first_key(value):
    return value is not None, value


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_floats,
        [f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row],
    ]
