"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tassel.llm import queries
from tassel.llm.kernels import suffixes
from tassel.llm.suffix_dedup import dedup_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    brute_force_substring_dedup,
    replace_random_words,
    generate_text,
    read_texts,
    table,
)
from tests.support.compare import assert_same_rows


def make_overlapping_corpus() -> dict[int, str]:
    """Build a corpus of overlapping excerpts, periodic texts, duplicates and edge cases.

    The excerpts share one source text, and most are close to the minimum match length.
    """
    rng = random.Random(1)
    source = generate_text(1, 400)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([40, 90, 95, 99, 100, 101, 300])]

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(sample_excerpt() for _ in range(rng.randint(1, 5)))
            for _ in range(150)
        ),
        *(
            (generate_text(period, 30)[:period] * 200)[:110]
            for period in range(1, 80, 3)
        ),
        *(generate_text(100 + period, 30)[:period] * 9 for period in range(11, 130, 7)),
        *("".join(rng.choices(["0" * 30, "1", "é"], k=40)) for _ in range(20)),
        *["q" * 100, "r" * 101, "s" * 99, "s" * 99, "t" * 60, "t" * 60],
        *[generate_text(2, 60)] * 30,
        *(
            f"{generate_text(200 + seed, 9)}{generate_text(3, 15)}{generate_text(300 + seed, 9)}"
            for seed in range(30)
        ),
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 1, 2000),
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("min_bytes", "max_bucket_segments"), [(100, 8192), (100, 3), (37, 8192)]
)
def test_dedup_substrings_matches_brute_force(spark, min_bytes, max_bucket_segments):
    texts = make_overlapping_corpus()
    result = collect_by_doc_id(
        dedup_substrings(table(spark, texts), min_bytes, max_bucket_segments)
    )
    actual = {doc_id: (*row[1:4], bytes(row.kept)) for doc_id, row in result.items()}
    assert actual == brute_force_substring_dedup(texts, min_bytes)
    for row in result.values():
        assert sum(end - start for start, end in row.spans) == row.n_removed


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_substring_dedup(read_texts(sample_dir))
    expected_rows = [
        (doc_id, *row[:3], sha256(row[3]).hexdigest())
        for doc_id, row in expected.items()
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir).collect(), expected_rows)


def test_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 50)
    n_bytes = len(text.encode())
    docs = table(spark, [(1, text), (1, text), (None, text), (2, text), (2, "short")])
    actual = dedup_substrings(docs).select("doc_id", "n_removed").collect()
    assert_same_rows(actual, [(1, 0), (1, 0), (None, 0), (2, n_bytes), (2, 5)])


def test_empty_table_and_min_bytes_validation(spark):
    assert dedup_substrings(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 32"):
        dedup_substrings(table(spark, []), min_bytes=20)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"ab" * 9, b"\0" * 20]), min_size=1, max_size=40
    )
)
def test_refinement_sorts_suffixes_in_small_batches(parts):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffixes, "_WAVE_SUFFIXES", 5)
        order = suffixes.suffix_array(np.frombuffer(data, np.uint8), 50).tolist()
    prefixes = [data[start : start + 50] for start in order if start + 50 <= len(data)]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)
