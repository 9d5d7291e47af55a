"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

import io
from contextlib import contextmanager, redirect_stdout


def get_query_plan(query, *mode: str) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        query.explain(*mode)
    return buffer.getvalue()


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_query_plan(df).rpartition("\n+- == Initial Plan ==")[0]


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
