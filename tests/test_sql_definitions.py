"""Every query with a SQL definition must match it on sample, edge-case and empty tables."""

import pytest

from tassel.queries.catalog import all_queries, sql_definition
from tests.support.compare import assert_matches_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql_definition(name)]
QUERIES_REQUIRING_TRAINING_DATA = {"saved_model_scoring"}


def is_ordered_query(name: str) -> bool:
    return name == "student_preview" or sql_definition(name).splitlines()[
        -1
    ].startswith("ORDER BY")


def check(spark, data_dir: str, name: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_matches_definition(result, data_dir, name, is_ordered_query(name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_SQL if name not in QUERIES_REQUIRING_TRAINING_DATA],
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, empty_dir, name)
