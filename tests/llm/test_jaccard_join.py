"""Tests for the Jaccard join and its helpers against a brute-force all-pairs comparison."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tassel.llm import components, queries, repeats
from tassel.llm.components import connected_components
from tassel.llm.frames import select_texts
from tassel.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from tassel.llm.kernels import regions
from tassel.llm.kernels.postings import corpus_counts
from tassel.llm.kernels.words import shingle_sets
from tassel.llm.set_links import SimilarityConfig
from tassel.llm.workspace import Workspace
from tassel.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    brute_force_jaccard,
    reference_connected_components,
    generate_text,
    run_sql,
    shingle_set,
    table,
)
from tests.support.compare import assert_same_rows


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus of edge cases, exact duplicates and near-duplicate clusters.

    Also includes a chain of overlapping texts and one document concatenating the base texts.
    """
    base_texts = [generate_text(seed, 120) for seed in range(12)]
    chain_words = generate_text(20, 700).split()
    boundary_words = generate_text(21, 14).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        " ".join(boundary_words),
        " ".join(boundary_words[:-2]),
        " ".join(boundary_words[3:]),
        *[base_texts[0]] * 40,
        *(
            replace_random_words(base_texts[1], seed, 1 + seed % 3)
            for seed in range(90)
        ),
        *(
            replace_random_words(base, seed, 1 + seed % 2)
            for base in base_texts[2:]
            for seed in range(12)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 6)),
        generate_text(22, 40_000),
        replace_random_words(generate_text(22, 40_000), 1, 500),
    ]
    doc_ids = random.Random(1).sample(range(-(2**62), 2**62, 2**40), len(texts))
    return {-(2**63): " ".join(base_texts + chain_words), **dict(zip(doc_ids, texts))}


@pytest.fixture
def compared_rows(spark, monkeypatch):
    """Count compared rows in an accumulator and fail if a region has more than 48 members."""
    counter = spark.sparkContext.accumulator(0)
    original_link_members = regions.link_members

    def spy_link_members(batches, **kwargs):
        batches = list(batches)
        region_sizes = Counter(
            region for batch in batches for region in batch["region"].to_pylist()
        )
        counter.add(region_sizes.total())
        if max(region_sizes.values(), default=0) > 48:
            raise MemoryError(region_sizes.most_common(1))
        return original_link_members(batches, **kwargs)

    monkeypatch.setattr(regions, "link_members", spy_link_members)
    return counter


def assert_matches_brute_force(
    spark, texts, config=SimilarityConfig(), count_links=True
):
    result = jaccard_classes(table(spark, texts), config, count_links).collect()
    expected = [
        (doc_id, *row[: 2 + count_links])
        for doc_id, row in brute_force_jaccard(texts).items()
    ]
    assert_same_rows(result, expected)


def test_clusters_and_link_counts_match_brute_force(spark):
    assert_matches_brute_force(spark, make_near_duplicate_corpus())


@pytest.mark.parametrize("count_links", [True, False])
def test_oversized_regions_match_brute_force(spark, compared_rows, count_links):
    assert_matches_brute_force(
        spark,
        make_near_duplicate_corpus(),
        SimilarityConfig(region_members=24),
        count_links,
    )


def test_equivalent_templated_documents_are_compared_once(spark, compared_rows):
    template = generate_text(1, 100)
    # Texts with short unique suffixes meet the similarity threshold; those with long ones do not.
    suffixes = [
        [f"{doc_id}x{i}" for i in range(1 + doc_id % 2 * 14)] for doc_id in range(600)
    ]
    texts = {
        doc_id: " ".join([template, *words]) for doc_id, words in enumerate(suffixes)
    }
    assert_matches_brute_force(spark, texts)
    assert compared_rows.value == 2


def test_skips_comparisons_in_connected_cluster_when_not_counting_links(
    spark, compared_rows
):
    words = generate_text(1, 300).split()
    texts = {i: " ".join(words[:i] + words[i + 1 :]) for i in range(300)}
    assert_matches_brute_force(
        spark, texts, SimilarityConfig(region_members=24), count_links=False
    )
    assert compared_rows.value < len(texts)


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries.sql_definition("near_duplicate_classes"))
    result = queries.near_duplicate_classes(spark, sample_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_preserves_rows_with_duplicate_or_null_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    docs = table(
        spark,
        [(1, text), (1, text), (None, text), (2, text), (3, other_text), (3, "x")],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {1: 2, None: 1, 3: 2}


def test_empty_table(spark):
    assert jaccard_classes(table(spark, [])).collect() == []


@pytest.mark.parametrize("task_edges", [1000, 1])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    path_nodes = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
    ]
    random.Random(3).shuffle(edges)
    with Workspace(spark, "test") as workspace:
        edges_df = create_local_df(spark, edges, "a bigint, b bigint")
        actual = connected_components(edges_df, workspace).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_counts_stay_exact_when_buckets_are_salted(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_HASHES", 50)
    texts = {
        doc_id: f"{generate_text(0, 6)} {generate_text(1 + doc_id % 300, 8)}"
        for doc_id in range(500)
    }
    with Workspace(spark, "test") as workspace:
        hash_shingles = partial(shingle_sets, width=5)
        result = repeats.with_repeats(
            select_texts(table(spark, texts)), hash_shingles, 6, workspace
        ).toArrow()
    (batch,) = result.combine_chunks().to_batches()
    hashes = hash_shingles(batch["text"]).values
    expected = Counter(hashes.tolist())
    assert corpus_counts(batch, hashes).tolist() == [
        expected[h] for h in hashes.tolist()
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÄä\0 \n\x1c", max_size=40), max_size=8))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_shingles = list(
        shingle_sets(pa.array(["cut off", *texts], pa.string())[1:], 5)
    )
    word_shingles = [shingle_set(text) for text in texts]
    actual = [
        [len(np.intersect1d(a, b)) for a in hashed_shingles] for b in hashed_shingles
    ]
    assert actual == [[len(a & b) for a in word_shingles] for b in word_shingles]
