"""Exact substring deduplication, using suffix arrays built by bucket-pointer refinement.

A suffix array of the whole corpus does not fit in one task, so Spark builds the top-level buckets.
Each suffix is bucketed by the minimum q-gram in its first ``min_bytes`` bytes, which co-locates all
suffixes sharing that prefix. Adjacent suffixes usually share a bucket and are shuffled as one text
segment, and single-segment buckets are pruned before any text is shuffled. Each task then refines
its buckets; see ``kernels/suffixes.py``. Hashes are used only for partitioning: every removal is
based on an exact byte comparison.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import select_texts_with_id, with_group_min
from tassel.llm.kernels import suffixes
from tassel.llm.repeats import with_repeats
from tassel.llm.spans import remove_spans
from tassel.llm.workspace import Workspace

MIN_BYTES = 100
MAX_BUCKET_SEGMENTS = 8192


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs earlier.

    Returns doc_id, n_bytes, n_removed, n_spans, ``spans`` and ``kept`` for each row. ``kept`` holds
    the remaining bytes, in which a removal may have split a multi-byte character. Matches may
    overlap, never cross documents, and are computed on the original input. Null texts, short texts
    and rows with a null id are unchanged. Rows sharing an id have the same spans removed.
    ``max_bucket_segments`` limits task size and does not affect the result.
    """
    if min_bytes < suffixes.ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {suffixes.ANCHOR_BYTES}")
    find_anchors = partial(suffixes.segment_anchors, window=min_bytes)
    find_shared_segments = partial(suffixes.shared_segments, window=min_bytes)
    bytes_per_anchor = (min_bytes - suffixes.ANCHOR_BYTES) // 2 + 1
    with Workspace(docs.sparkSession, "suffix-dedup") as workspace:
        segments = workspace.store(
            with_repeats(
                select_texts_with_id(docs), find_anchors, bytes_per_anchor, workspace
            )
            .where(F.col("repeats").isNotNull())
            .mapInArrow(find_shared_segments, suffixes.SEGMENT_SCHEMA)
        )
        is_small_bucket = F.col("bucket_size") <= max_bucket_segments
        spans = (
            segments.where(is_small_bucket)
            .drop("bucket_size")
            .repartition("anchor")
            .sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(
                partial(suffixes.repeated_spans, window=min_bytes), suffixes.SPAN_SCHEMA
            )
        )
        skewed_segments = segments.where(~is_small_bucket).select(
            "doc_id", "start", "bytes"
        )
        if not skewed_segments.isEmpty():
            spans = spans.union(
                _find_skewed_bucket_spans(skewed_segments, min_bytes, workspace)
            )
        return remove_spans(docs, spans)


def _find_skewed_bucket_spans(
    segments: DataFrame, min_bytes: int, workspace: Workspace
) -> DataFrame:
    """Find duplicate spans in buckets too large for one task, such as those of a common footer.

    Identical segments are deduplicated first. The remaining suffixes are regrouped by their full
    ``min_bytes`` prefix, into buckets that need no refinement and can be aggregated and salted.
    """
    position = F.struct("doc_id", "start")
    is_duplicate = position != F.col("first")
    segments_with_first = workspace.store(with_group_min(segments, ["bytes"], position))
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - min_bytes))
    windows = (
        segments_with_first.where(~is_duplicate)
        .withColumn("shift", offset)
        .select(
            "doc_id",
            (F.col("start") + F.col("shift")).alias("start"),
            F.substring("bytes", F.col("shift") + 1, min_bytes).alias("bytes"),
        )
    )
    candidates = segments_with_first.unionByName(
        with_group_min(windows, ["bytes"], position, min_size=2)
    )
    end = F.col("start") + F.octet_length("bytes")
    return candidates.where(is_duplicate).select("doc_id", "start", end.alias("end"))
