"""Tests for paragraph deduplication using a brute-force reference and injected duplicates."""

import random
import re

import pyarrow as pa
import pytest
from tassel.llm.kernels.paragraphs import band_keys
from tassel.llm.kernels.words import shingle_sets
from tassel.llm.paragraph_dedup import ParagraphSearch, dedup_paragraphs, tune_bands
from tassel.llm.set_links import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    brute_force_jaccard,
    generate_text,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows


def repeated_word_offsets(texts: dict) -> dict[int, set]:
    """Return, per document, the byte offsets of words in previously seen 50-word windows."""
    seen = set()
    duplicate_offsets = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode().lower()
        words = data.split()
        offsets = [word.start() for word in re.finditer(rb"\S+", data)]
        for start in range(len(words) - 49):
            if (window_hash := hash(tuple(words[start : start + 50]))) in seen:
                duplicate_offsets[doc_id].update(offsets[start : start + 50])
            seen.add(window_hash)
    return duplicate_offsets


def removed_word_offsets(text: str | None, spans: list) -> set:
    offsets = {word.start() for word in re.finditer(rb"\S+", (text or "").encode())}
    return offsets & {
        offset for span in spans for offset in range(span.start, span.end)
    }


def test_keeps_only_first_paragraph_of_each_component(spark):
    rng = random.Random(1)
    variants = [
        replace_random_words(generate_text(seed % 9, 90), seed, seed % 4)
        for seed in range(220)
    ]
    pool = [
        *variants,
        *(generate_text(seed, 30) for seed in range(100, 140)),
        *["Short and common."] * 40,
    ]
    rng.shuffle(pool)
    paragraphs = {divmod(i, 3): text for i, text in enumerate(pool)}
    clusters = brute_force_jaccard(
        {key: text for key, text in paragraphs.items() if len(text) > 20}
    )

    def is_first_in_cluster(key):
        return key not in clusters or clusters[key][1] == key

    def join_paragraphs(doc_id, predicate):
        return "".join(
            f"{paragraphs[doc_id, i]}\n" for i in range(3) if predicate((doc_id, i))
        )

    docs = table(
        spark, {doc_id: join_paragraphs(doc_id, bool) for doc_id in range(100)}
    )
    paragraph_only_search = ParagraphSearch(passage_words=10_000)
    result = collect_by_doc_id(
        dedup_paragraphs(
            docs, SimilarityConfig(region_members=8), paragraph_only_search
        )
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        doc_id: join_paragraphs(doc_id, is_first_in_cluster) for doc_id in range(100)
    }


def test_removes_duplicate_passages_within_paragraphs_and_preserves_other_texts(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]))
    for seed in range(100, 140):
        passage = generate_text(seed, 50 + seed % 2 * 70).replace(
            ". ", ".\n" if seed % 3 else ". "
        )
        for doc_id in (seed, seed + 100):
            texts[doc_id] = (
                f"{generate_text(doc_id + 1000, 80)} {passage} {generate_text(doc_id + 2000, 80)}"
            )
    result = collect_by_doc_id(dedup_paragraphs(table(spark, texts)))
    for doc_id, text in texts.items():
        deduped_text = result[doc_id].text
        if doc_id < 200:
            assert deduped_text == (text or "")
        else:
            assert (
                len(split_words(text)) - len(split_words(deduped_text))
                >= 40 + doc_id % 2 * 60
            )
            assert deduped_text.startswith(generate_text(doc_id + 1000, 80))
            assert deduped_text.endswith(generate_text(doc_id + 2000, 80))


def test_removes_overlapping_excerpts_at_exact_word_boundaries(spark):
    texts = {}
    for seed in range(30):
        source_words = generate_text(seed, 400).split()
        texts[10 * seed] = " ".join(source_words)
        excerpts = [(0, 100), (60, 160), (200, 250), (201, 251), (300, 339)]
        for doc_id, (start, end) in enumerate(excerpts, start=10 * seed + 1):
            padding = [generate_text(doc_id + base, 120) for base in (1000, 2000)]
            texts[doc_id] = " ".join([padding[0], *source_words[start:end], padding[1]])
    texts[500] = " ".join(
        [
            generate_text(500, 70),
            generate_text(501, 90),
            generate_text(500, 70).replace("a", "A"),
        ]
    )
    result = collect_by_doc_id(dedup_paragraphs(table(spark, texts)))
    expected = repeated_word_offsets(texts)
    assert [len(expected[doc_id]) for doc_id in (*range(6), 500)] == [
        0,
        100,
        100,
        50,
        50,
        0,
        70,
    ]
    assert {
        doc_id: removed_word_offsets(texts[doc_id], row.spans)
        for doc_id, row in result.items()
    } == expected


def test_removes_short_duplicates_regardless_of_line_breaks(spark):
    originals = {
        size: generate_text(size, size).replace(" ", "\n")
        for size in (1, 4, 17, 30, 49)
    }
    duplicates = {100 + size: text for size, text in originals.items()}
    duplicates |= {
        200 + size: text.replace("\n", " ", 9) + "\n"
        for size, text in originals.items()
    }
    non_duplicates = {
        300: f"{originals[17]}\nmore",
        301: "\n".join(reversed(originals[30].split())),
    }
    result = collect_by_doc_id(
        dedup_paragraphs(table(spark, originals | duplicates | non_duplicates))
    )
    expected = originals | dict.fromkeys(duplicates, "") | non_duplicates
    assert {doc_id: row.text for doc_id, row in result.items()} == expected


def test_tuned_lsh_bands_meet_target_recall():
    bands, rows_per_band = tune_bands(0.8, 0.999, 96)
    assert (bands, rows_per_band) == (18, 5) and tune_bands(1.0, 0.999, 96) == (1, 96)
    full_texts = [generate_text(seed, 54) for seed in range(4000)]
    truncated_texts = [text.rsplit(" ", 10)[0] for text in full_texts]
    shingle_batches = [
        shingle_sets(pa.array(texts), 5) for texts in (full_texts, truncated_texts)
    ]
    keys = [
        band_keys(shingles, bands, rows_per_band).values for shingles in shingle_batches
    ]
    assert (keys[0] == keys[1]).reshape(-1, bands).any(axis=1).mean() > 0.997
    with pytest.raises(ValueError, match="needs more"):
        tune_bands(0.1, 0.999, 8)


def test_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 70)
    docs = table(spark, [(1, text), (1, text), (None, text), (2, text), (2, "short")])
    actual = dedup_paragraphs(docs).select("doc_id", "text").collect()
    assert_same_rows(actual, [(1, text), (1, text), (None, text), (2, ""), (2, "")])


def test_empty_table(spark):
    assert dedup_paragraphs(table(spark, [])).collect() == []
