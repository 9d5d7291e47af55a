"""Look up queries and their SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tassel.queries import (
    exploration,
    forecasts,
    modelling,
    register,
    reports,
    scoring,
    streams,
    student_files,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    student_files,
    reports,
    exploration,
    register,
    modelling,
    scoring,
    forecasts,
    streams,
)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definition(name: str) -> str | None:
    """Return the DuckDB SQL that defines a query's result, or None if there is no definition.

    The SQL reads from views named after the tables. A ``{{other}}`` placeholder expands to the
    query in ``other.sql``.
    """
    sql_file = files("tassel.queries") / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = sql_file.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{sql_definition(match[1])})", template
    )
