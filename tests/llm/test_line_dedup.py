"""Tests for line deduplication against hand-computed cases and the reference SQL."""

from tassel.llm import queries
from tassel.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import run_sql, table
from tests.support.compare import assert_same_rows


def lines(letters: str) -> str:
    return "\n".join(letters)


def test_removes_duplicate_windows_and_merges_spans(spark):
    cases = [
        (-5, lines("abcdx"), lines("abcdx"), 0, 0),
        (2, lines("yabcdz"), lines("yz"), 4, 1),
        (2, lines("yabcdz"), lines("yz"), 4, 1),
        (3, lines("abcqbcd"), "q", 6, 2),
        (4, lines("mmmmm"), "m", 4, 1),
        (5, lines("ab"), lines("ab"), 0, 0),
        (6, "\n\n\n\n\n", "\n\n\n\n\n", 0, 0),
        (7, None, "", 0, 0),
        (8, lines("rst"), lines("rst"), 0, 0),
        (8, lines("rst"), lines("rst"), 0, 0),
        (9, lines("uv" * 50_000), lines("uv"), 99_998, 1),
        (None, lines("abc"), lines("abc"), 0, 0),
    ]
    result = dedup_lines(table(spark, [case[:2] for case in cases]))
    actual = result.select(
        "doc_id", "text", "n_lines_removed", "n_spans", "starts"
    ).collect()
    assert_same_rows(actual, [(case[0], *case[2:], "starts") for case in cases])


def test_preserves_lines_of_different_text_with_same_id(spark):
    docs = table(
        spark, [(1, lines("abc")), (2, lines("abcd")), (2, lines("wxyz")), (2, None)]
    )
    result = dedup_lines(docs.withColumnRenamed("starts", "text_key"))
    actual = result.select("doc_id", "text", "text_key").collect()
    expected = [(1, lines("abc")), (2, "d"), (2, lines("wxyz")), (2, "")]
    assert_same_rows(actual, [(*row, "starts") for row in expected])


def test_keeps_only_first_of_many_duplicates(spark):
    docs = table(
        spark, [*((doc_id, lines("abcd")) for doc_id in range(3000)), (5000, "")]
    )
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 5000]


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.sql_definition("deduplicated_lines"))
    result = queries.deduplicated_lines(spark, sample_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_empty_table(spark):
    assert dedup_lines(table(spark, [])).collect() == []
