"""Helpers for column references and literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return ``value`` as a Column, quoting names to support file headers with dots or backticks."""
    if isinstance(value, str):
        return F.col("`" + value.replace("`", "``") + "`")
    return value


def as_columns(values: Sequence[ColumnOrName]) -> list[Column]:
    """Apply ``as_column`` to each value."""
    return [as_column(value) for value in values]


def double_array(values: Sequence[ColumnOrName]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return F.array(*[value.cast("double") for value in as_columns(values)])


def constant_array(items: Sequence, element_type: str) -> Column:
    """Build a lookup array of any size that Catalyst constant-folds into a single literal.

    Pass structs as dicts. The generated code does not grow with the array.
    """
    return F.from_json(F.lit(json.dumps(list(items))), f"array<{element_type}>")


def name_at(index: ColumnOrName, names: Sequence[str]) -> Column:
    """Look up a name by its zero-based index."""
    return constant_array(names, "string")[as_column(index)]
