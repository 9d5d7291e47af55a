"""Tests for quality filtering, using reference statistics and examples for each line rule."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tassel.llm import queries
from tassel.llm.quality import assess_quality, keep_quality, first_line_violation
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
    read_texts,
    table,
    split_words,
)
from tests.support.plans import get_query_plan


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def assert_statistics(result, texts):
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = {
        doc_id: tuple(row[column] for column in columns)
        for doc_id, row in result.items()
    }
    assert actual == {
        doc_id: expected_statistics(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in result.values())


def test_statistics_of_edge_case_and_very_long_texts(spark):
    passage = generate_text(1, 25)
    repetitive_texts = [
        "a a a a",
        "a b c\na b c",
        f"{passage} {generate_text(2, 50)} {passage}",
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, generate_text(3, 200_000)]
    texts = dict(enumerate(texts))
    assert_statistics(collect_by_doc_id(assess_quality(table(spark, texts))), texts)


def test_sample_data_results_agree_with_quality_labels(spark, sample_dir):
    result = collect_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    assert_statistics(result, read_texts(sample_dir))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labelled_results = [(row["quality"], result[row["doc_id"]]) for row in labels]
    high_quality_kept = [
        row.kept for quality, row in labelled_results if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for quality, row in labelled_results if not quality]
    assert all(high_quality_kept) and sum(low_quality_kept) < 0.1 * len(
        low_quality_kept
    )


def test_line_rules_report_expected_violations(spark):
    expected_violations = {
        "A plain sentence stays.": None,
        'She said: "Stop!"': None,
        "One sentence ends. Another is cut": None,
        "这是一个句子。": None,
        "   ": None,
        "Prices rose by 5% & more.": None,
        "Copyright Somebody. All Rights Reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "Home | News | Sport | Weather.": "navigation",
        "« Back to top.": "navigation",
        "cheap shoes best shoes": "punctuation",
        "BUY!! NOW!! TODAY!!": "punctuation",
        "win$$$ big### now***.": "punctuation",
    }
    result = table(spark, enumerate(expected_violations)).select(
        "text", first_line_violation(F.col("text"))
    )
    assert dict(result.collect()) == expected_violations


def test_filters_lines_then_drops_documents_with_excessive_removal(spark):
    body = generate_text(4, 60)
    menu = " | ".join(generate_text(5, 70).split())
    rows = [
        (1, f"Log in\n{body}\n\nAll rights reserved."),
        (2, f"{body}\n{menu}"),
        (3, None),
    ]
    docs = table(spark, [*rows, (None, body), (4, body), (4, body)])
    filtered_df = keep_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text, row.kept) for row in filtered_df.collect()
    ) == {
        (1, f"{body}\n", "kept"): 1,
        (None, body, "kept"): 1,
        (4, body, "kept"): 2,
    }
    assert collect_by_doc_id(assess_quality(docs))[1].n_lines_removed == 2
    assert not any(
        node in get_query_plan(filtered_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_empty_table(spark):
    assert assess_quality(table(spark, [])).collect() == []
