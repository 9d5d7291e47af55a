"""Exact and near-duplicate paragraph removal using MinHash LSH.

Paragraphs that collide in an LSH band are verified by exact Jaccard similarity. Verified pairs are
grouped into connected components, and only the earliest paragraph in each component is kept.

A copied passage often sits inside a paragraph or spans several short ones, so comparing whole
paragraphs would miss it. Such passages are extracted using landmarks that recur in the corpus as
boundaries, and are deduplicated like any other paragraph.

Partially overlapping excerpts may still fall below the similarity threshold. To catch them, every
window of ``passage_words`` around a recurring landmark is also matched exactly, and removed if the
same words start at an earlier position. This removes exact duplicates in full.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import select_texts_with_id, with_group_min
from tassel.llm.kernels import paragraphs, rare_shingles
from tassel.llm.repeats import find_repeats, with_repeats
from tassel.llm.set_links import SetJoin, SimilarityConfig
from tassel.llm.spans import remove_spans
from tassel.llm.workspace import Workspace

_BYTES_PER_LANDMARK = 36


@dataclass(frozen=True)
class ParagraphSearch:
    """Length thresholds and LSH recall settings for paragraph deduplication."""

    # Shorter lines, such as headings and greetings, recur naturally without being copied.
    min_words: int = 20
    # A duplicate passage of this length is removed in full, regardless of its position.
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 96


def tune_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective LSH ``(bands, rows)`` that achieves ``recall`` at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        collision_prob = threshold**rows
        bands = math.ceil(
            math.log1p(-recall) / math.log1p(-min(collision_prob, recall))
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"A recall of {recall} at {threshold} needs more than {max_hashes} hashes"
    )


def dedup_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    search: ParagraphSearch = ParagraphSearch(),
) -> DataFrame:
    """Remove paragraphs and passages that exactly or nearly duplicate earlier ones.

    Returns doc_id, n_bytes, n_removed, n_spans, the removed byte ``spans`` and ``text`` per row.

    Each line is a paragraph. Words are split on ASCII whitespace, and A-Z is lowercased. Null text
    becomes an empty string, and nothing is removed from rows with a null id. Rows that share an id
    have the same spans removed. A text shorter than a passage is removed if an earlier one has the
    same words, ignoring line breaks. Consecutive repetitions of a phrase of up to eleven words
    count as a single passage, not as duplicates of each other.
    """
    with Workspace(docs.sparkSession, "paragraph-dedup") as workspace:
        texts = select_texts_with_id(docs)
        hash_landmarks = partial(
            paragraphs.landmark_hashes, passage_words=search.passage_words
        )
        with Workspace(docs.sparkSession, "landmarks") as scratch:
            texts_with_repeats = with_repeats(
                texts, hash_landmarks, _BYTES_PER_LANDMARK, scratch
            )
            exact_spans = _find_exact_duplicates(
                texts_with_repeats, texts, search, workspace
            )
            occurrences, distinct_units = _extract_paragraphs(
                texts_with_repeats, similarity, search, workspace
            )
        candidates = _find_candidate_sets(distinct_units, texts, similarity, workspace)
        clusters = SetJoin(similarity, workspace).classes(
            _prune_unique_shingles(candidates, similarity, workspace)
        )

        first = F.col("first")
        is_duplicate = (F.col("doc_id") != first["doc_id"]) | (
            F.col("start") >= first["end"]
        )
        matched = occurrences.join(
            _find_first_occurrences(distinct_units, clusters, workspace).hint("merge"),
            "digest",
        )
        deduped = remove_spans(
            docs,
            matched.where(is_duplicate).select(exact_spans.columns).union(exact_spans),
        )
    return deduped.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    ).drop("kept")


def _find_exact_duplicates(
    texts_with_repeats: DataFrame,
    texts: DataFrame,
    search: ParagraphSearch,
    workspace: Workspace,
) -> DataFrame:
    """Materialize ``doc_id``, ``start`` and ``end`` for duplicate windows and short texts.

    Duplicate segments are reported in full. The remaining segments are split into windows only if
    they share a landmark with a different segment, which happens at the boundaries of a match.
    """
    extract_segments = partial(
        paragraphs.cut_segments, passage_words=search.passage_words
    )
    extract_windows = partial(
        paragraphs.segment_windows, passage_words=search.passage_words
    )
    key_cols = ["landmark", "digest"]
    span_cols = ["doc_id", "start", "end"]
    position = F.struct("doc_id", "start")
    segment_pos = F.struct("doc_id", "segment_start")
    with Workspace(texts.sparkSession, "segments") as scratch:
        segments = scratch.store(
            texts_with_repeats.mapInArrow(extract_segments, paragraphs.SEGMENT_SCHEMA)
        )
        flagged = scratch.store(
            with_group_min(segments, key_cols, position).select(
                *span_cols, "landmark", (position != F.col("first")).alias("is_copy")
            )
        )
        candidate_spans = (
            with_group_min(
                flagged.where(~F.col("is_copy")), ["landmark"], position, min_size=2
            )
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
        texts_with_spans = texts.join(candidate_spans.hint("merge"), "doc_id")
        windows = scratch.store(
            texts_with_spans.mapInArrow(extract_windows, paragraphs.WINDOW_SCHEMA)
        )
        duplicates = with_group_min(windows, key_cols, segment_pos, min_size=2).where(
            segment_pos != F.col("first")
        )
        return workspace.store(
            flagged.where("is_copy")
            .select(span_cols)
            .union(duplicates.select(span_cols))
        )


def _extract_paragraphs(
    texts_with_repeats: DataFrame,
    similarity: SimilarityConfig,
    search: ParagraphSearch,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return all paragraph occurrences, and each digest's first position, count and band keys."""
    bands, rows = tune_bands(
        similarity.min_percent / 100, search.recall, search.max_hashes
    )
    extract_units = partial(
        paragraphs.cut_units,
        min_words=search.min_words,
        passage_words=search.passage_words,
        width=similarity.shingle_words,
        bands=bands,
        rows=rows,
    )
    with Workspace(texts_with_repeats.sparkSession, "paragraphs") as scratch:
        units = scratch.store(
            texts_with_repeats.mapInArrow(extract_units, paragraphs.UNIT_SCHEMA)
        )
        distinct_units = (
            units.groupBy("digest")
            .agg(
                F.min(F.struct("doc_id", "start", "end")), F.count("*"), F.first("keys")
            )
            .toDF("digest", "first", "n", "keys")
            .withColumn("id", F.monotonically_increasing_id())
        )
        return workspace.store(units.drop("keys")), workspace.store(distinct_units)


def _find_candidate_sets(
    distinct_units: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Build shingle sets from the source text for paragraphs that collide in an LSH band."""
    n_keys = distinct_units.agg(F.sum(F.size("keys"))).first()[0] or 0
    band_keys = distinct_units.select("id", "keys")
    collisions = find_repeats(band_keys, paragraphs.listed_hashes, n_keys, workspace)
    candidate_spans = (
        distinct_units.join(collisions.hint("merge"), "id", "left_semi")
        .groupBy("first.doc_id")
        .agg(
            F.collect_list(F.struct("id", "keys", "first.start", "first.end")).alias(
                "spans"
            )
        )
    )
    shingle_spans = partial(paragraphs.span_sets, width=similarity.shingle_words)
    sets = texts.join(candidate_spans.hint("merge"), "doc_id").mapInArrow(
        shingle_spans, paragraphs.SET_SCHEMA
    )
    return workspace.store(sets)


def _prune_unique_shingles(
    sets: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Drop shingles unique to one set, then drop sets that cannot meet the similarity threshold."""
    n_shingles = (sets.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0) // 8
    shingles = sets.select("id", "shingles")
    repeats = find_repeats(shingles, rare_shingles.stored_sets, n_shingles, workspace)
    prune = partial(rare_shingles.trim_sets, min_percent=similarity.min_percent)
    pruned_sets = sets.join(repeats.hint("merge"), "id").mapInArrow(
        prune, rare_shingles.SCHEMA
    )
    return workspace.store(pruned_sets.where("may_link"))


def _find_first_occurrences(
    distinct_units: DataFrame, clusters: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map each potentially duplicated ``digest`` to the ``first`` position in its component."""
    repeated = workspace.store(
        distinct_units.join(clusters.hint("merge"), "id", "left")
        .where((F.col("n") > 1) | F.col("component_id").isNotNull())
        .select("digest", "first", F.coalesce("component_id", "id"))
        .toDF("digest", "place", "component_id")
    )
    return with_group_min(repeated, ["component_id"], F.col("place")).select(
        "digest", "first"
    )
