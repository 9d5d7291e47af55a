"""Tests for the join and aggregation helpers shared by the text operators."""

import pytest
from pyspark.sql import functions as F

from tassel.llm import frames
from tassel.runtime import create_local_df
from tests.llm.support import table
from tests.support.plans import get_final_plan


@pytest.mark.parametrize("max_bytes, cells", [(2**20, 2**20), (0, 2**20), (0, 1)])
def test_with_annotations_matches_left_join_across_size_limits(
    spark, monkeypatch, max_bytes, cells
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(frames, "_BITMAP_CELLS", cells)
    rows = [
        *((doc_id, "text") for doc_id in range(-50, 200)),
        (None, "text"),
        (7, None),
    ]
    docs = table(spark, rows).withColumns({"cell": F.lit(1), "bits": F.lit(2)})
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(-49, 400, 7)),
        (None, 1),
        (7, None),
    ]
    labels_df = create_local_df(spark, labels, "doc_id int, label int")
    actual = frames.with_annotations(docs, labels_df)
    expected = docs.join(labels_df, "doc_id", "left")
    assert actual.columns == expected.columns
    assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_unannotated_documents_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    docs = spark.range(5000, numPartitions=1).toDF("doc_id")
    labels_df = spark.range(0, 5000, 50).selectExpr("id AS doc_id", "1 AS label")
    joined_df = frames.with_annotations(docs, labels_df)
    assert "SortMergeJoin" in get_final_plan(joined_df)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("label")
    )
    assert (4900, 0) in [row[1:] for row in partition_counts.collect()]


def test_with_group_min_annotates_every_row_of_large_group(spark):
    df = spark.range(1, 3001).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    result = frames.with_group_min(df, ["key"], F.col("id"), min_size=2)
    assert sorted(result.select("id", "first", "group_size").collect()) == [
        (row_id, 3, 1000) for row_id in range(3, 3001, 3)
    ]
