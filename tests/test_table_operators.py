"""Test selection, summary and feature operators on tables with raw CSV headers as column names."""

import json
import math

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tassel.functions.numbers import integer_bin
from tassel.operators import features, summaries, tables
from tassel.runtime import create_local_df
from tassel.schema import OUTCOMES, RESOLVED_OUTCOMES
from tassel.sources.delimited import read_delimited
from tests.support.compare import assert_same_rows

AGE = "Age at enrollment"
ADMISSION = "Admission grade"
GRADE = "Units 1st sem. (grade)"
# Synthetic test data with one missing grade and one missing outcome.
SAMPLE_CSV = f"""Gender;{AGE};{ADMISSION};{GRADE};Target
0;18;126.7;14.0;Graduate
1;18;126.2;0.0;Dropout
1;18;126.0;10.5;Dropout
0;18;140.0;12.0;Enrolled
0;19;;11.0;Enrolled
1;20;140.9;13.0;
"""


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    file = tmp_path_factory.mktemp("files") / "students.csv"
    file.write_text(SAMPLE_CSV)
    return str(file)


@pytest.fixture(scope="module")
def table(spark, path):
    return read_delimited(spark, path)


def test_types_are_inferred_unless_a_schema_is_given(spark, table, path):
    assert [dtype for _, dtype in table.dtypes] == [
        "int",
        "int",
        "double",
        "double",
        "string",
    ]
    explicit_schema_df = read_delimited(
        spark, path, schema="a string, b bigint, c float, d double, e string"
    )
    assert (
        explicit_schema_df.first()[:2] == ("0", 18)
        and explicit_schema_df.count() == table.count() == 6
    )


def test_select_columns_keeps_duplicates_and_escapes_names(table):
    assert tables.select_columns(table, ["Gender"]).count() == 6
    assert tables.select_columns(table, [GRADE]).first() == (14.0,)


def test_rename_columns_can_swap_names(table):
    renamed = tables.rename_columns(table, {"Gender": AGE, AGE: "Gender"})
    assert renamed.columns[:2] == [AGE, "Gender"]


def test_select_numeric_excludes_id_and_year_columns(spark):
    df = create_local_df(
        spark, [], "id bigint, b double, year smallint, a int, c float, t string"
    )
    assert tables.select_numeric(df).columns == ["b", "a", "c"]


def test_incomplete_rows_are_dropped(spark, table):
    assert tables.drop_incomplete(table, [AGE, ADMISSION, "Target"]).count() == 4
    edge_case_df = create_local_df(
        spark, [(math.nan,), (math.inf,), (0.0,)], "x double"
    )
    assert tables.drop_incomplete(edge_case_df, ["x"]).collect() == [(0.0,)]


def test_filter_class_is_case_sensitive(table):
    assert tables.filter_class(table, "Target", "Dropout", "graduate").count() == 2


def test_non_numeric_strings_cast_to_null(spark):
    df = create_local_df(spark, [("1.5", 1), ("n/a", 2)], "text string, whole int")
    assert tables.cast_double(df, df.columns).collect() == [(1.5, 1.0), (None, 2.0)]


def test_sorting_puts_nulls_first(table):
    grades = [row[ADMISSION] for row in tables.sort_by(table, [ADMISSION]).collect()]
    assert grades == [None, 126.0, 126.2, 126.7, 140.0, 140.9]
    assert [
        row[ADMISSION] for row in tables.preview(table, [ADMISSION], 2).collect()
    ] == grades[:2]


def test_json_omits_nulls_and_quotes_nan(spark):
    df = create_local_df(spark, [(None, math.nan, "")], "a int, b double, c string")
    assert json.loads(tables.rows_to_json(df).first().json) == {"b": "NaN", "c": ""}


def test_counts_treat_null_as_a_value(table):
    counts = [("Graduate", 1), ("Dropout", 2), ("Enrolled", 2), (None, 1)]
    assert_same_rows(summaries.value_counts(table, "Target").collect(), counts)
    assert_same_rows(
        summaries.distinct_values(table, "Target").collect(), [c[:1] for c in counts]
    )
    shares = [(target, count, count * 100 / 6) for target, count in counts]
    assert_same_rows(summaries.class_distribution(table, "Target").collect(), shares)
    crosstab = [(0, "Graduate", 1), (0, "Enrolled", 2), (1, "Dropout", 2), (1, None, 1)]
    assert_same_rows(
        summaries.cross_counts(table, "Gender", "Target").collect(), crosstab
    )


def test_rate_denominator_includes_all_rows_in_group(table):
    rates = summaries.rate_by(
        table, [integer_bin(ADMISSION)], F.col("Target") == "Dropout"
    )
    assert_same_rows(
        rates.collect(), [(126, 3, 2, 200 / 3), (140, 2, 0, 0.0), (None, 1, 0, 0.0)]
    )


def test_resolved_rates_exclude_unresolved_outcomes(table):
    rates = summaries.resolved_rate_by(
        table, [AGE], "Target", OUTCOMES, event="Dropout", resolved=RESOLVED_OUTCOMES
    )
    expected = [
        (18, 4, 2, 1, 1, 3, 200 / 3),
        (19, 1, 0, 1, 0, 0, None),
        (20, 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(rates.collect(), expected)


def test_means_include_zeros(table):
    means = summaries.mean_by(table, ["Gender"], GRADE)
    assert_same_rows(means.collect(), [(0, 3, 37 / 3), (1, 3, 23.5 / 3)])


def test_labels_are_indexed_by_frequency_then_alphabetically(spark):
    df = create_local_df(
        spark, [(name,) for name in [*"ccbbazzz", None]], "class string"
    )
    labelled = features.index_labels(df, "class").collect()
    assert len(labelled) == 8 and dict(labelled) == {"z": 0, "b": 1, "c": 2, "a": 3}


def test_assemble_features_preserves_order_and_rejects_nulls(table):
    assert features.assemble_features(
        table, [AGE, "Gender"]
    ).first().features.tolist() == [18, 0]
    with pytest.raises((Py4JJavaError, PySparkException), match="Encountered null"):
        features.assemble_features(table, [ADMISSION]).collect()


@pytest.mark.parametrize("error", [0.0, 0.001])
def test_bucket_edges_are_deduplicated(spark, error):
    df = create_local_df(spark, [(x,) for x in [0] * 6 + [1, 2, 3, 4, None]], "x int")
    buckets = dict(features.with_quantile_buckets(df, ["x"], error=error).collect())
    assert buckets == {0: 1, 1: 1, 2: 2, 3: 2, 4: 2, None: None}


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_and_complete(spark, key):
    df = spark.range(2000).select(F.nullif("id", F.lit(7)).alias("id"))
    train, test = (
        set(split.collect()) for split in features.train_test_split(df, key=key)
    )
    assert len(train | test) == len(train) + len(test) == 2000
    assert 340 < len(test) < 460


def test_keyed_split_is_independent_of_partitioning(spark):
    input_df = spark.range(2000)
    test_splits = [
        features.train_test_split(df, key="id")[1]
        for df in (input_df, input_df.repartition(7))
    ]
    assert_same_rows(*[split.collect() for split in test_splits])


@pytest.mark.parametrize("size", [0, 2, 4, 9])
def test_preview_by_integer_key_handles_nulls_and_ties(spark, size):
    sorted_rows = [(None, "a"), (None, "b"), (None, "c"), (1, "a"), (1, "b"), (2, "a")]
    df = create_local_df(spark, sorted_rows[::-1], "key int, name string")
    assert tables.preview(df, ["key", "name"], size).collect() == sorted_rows[:size]
