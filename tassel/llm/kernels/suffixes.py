"""Text segmentation and suffix array construction by bucket-pointer refinement.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum
hash of its 32-byte n-grams, so identical windows have the same anchor. A *segment* is the text
covered by consecutive windows that share an anchor.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import (
    Batches,
    Ragged,
    blocks,
    changes,
    sliding_minimum,
    rebatch_by_key,
)
from tassel.llm.kernels.cuts import merge_ranges
from tassel.llm.kernels.postings import corpus_counts
from tassel.llm.kernels.words import sliding_uint64, mix64

ANCHOR_BYTES = 32
SEGMENT_SCHEMA = "anchor bigint, bucket_size bigint, periodic boolean, doc_id bigint, start bigint, bytes binary"
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"

_SEGMENT_WINDOWS = 128
_WAVE_SUFFIXES = 2**15
_GRAM_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class Segments(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    # True if the anchor repeats within the segment, which may then contain duplicate windows.
    periodic: np.ndarray


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading 8 bytes, and each points to its bucket's first
    slot. A bucket with a common prefix of ``offset`` bytes is sorted by the pointers ``offset``
    bytes ahead. Pointers are updated after each chunk of buckets, so later chunks can reuse them.
    """
    ngrams = sliding_uint64(data, ">").astype(np.uint64)
    order = np.argsort(ngrams)
    is_bucket_start = changes(ngrams[order])
    pointers = np.full(len(data) + depth, -1)
    pointers[order] = np.maximum.accumulate(is_bucket_start * np.arange(len(data)))

    offset = 8
    while offset < depth:
        tied_slots = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        chunk_starts = np.searchsorted(
            tied_slots, pointers[order[tied_slots[::_WAVE_SUFFIXES]]]
        )
        for slots in np.split(tied_slots, chunk_starts):
            suffixes = order[slots]
            keys = pointers[suffixes] * (len(data) + 1) + pointers[suffixes + offset]
            key_order = np.argsort(keys, kind="stable")
            order[slots] = suffixes = suffixes[key_order]
            is_bucket_start[slots] = is_new_key = changes(keys[key_order])
            pointers[suffixes] = np.maximum.accumulate(is_new_key * slots)
        offset *= 2
    return order


def segment_anchors(texts: pa.Array, window: int) -> Ragged:
    """Return the segment anchors of each text, counting periodic segments twice."""
    text = Ragged.from_binary(texts)
    segments = _build_segments(text, window)
    rows, anchors = (
        np.repeat(x, 1 + segments.periodic) for x in (segments.rows, segments.anchors)
    )
    return Ragged.of_sizes(anchors, np.bincount(rows, minlength=len(text)))


def shared_segments(batches: Batches, window: int) -> Batches:
    """Yield the segments whose anchor occurs more than once in the corpus."""
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        segments = _build_segments(text, window)
        counts = corpus_counts(block, segments.anchors)
        segments = Segments(*(field[counts > 1] for field in segments))
        yield pa.record_batch(
            {
                "anchor": segments.anchors.view(np.int64),
                "bucket_size": counts[counts > 1],
                "periodic": segments.periodic,
                "doc_id": block["doc_id"].take(segments.rows),
                "start": segments.starts - text.offsets[segments.rows],
                "bytes": text.slices(segments.starts, segments.sizes).to_binary(),
            }
        )


def repeated_spans(batches: Batches, window: int) -> Batches:
    """Yield spans whose windows also occur earlier. Input must be sorted by anchor and position."""
    for batch in rebatch_by_key(blocks(batches, "bytes", 2**20), "anchor"):
        positions = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["start"].to_numpy()]
        )
        segments = Ragged.from_binary(batch["bytes"])

        # Deduplicate before suffix sorting, since identical segments would tie at every offset.
        codes = batch["bytes"].dictionary_encode().indices.to_numpy()
        first_rows = np.unique(codes, return_index=True)[1]
        is_duplicate = (positions != positions[first_rows[codes]]).any(axis=1)
        yield _build_span_batch(positions[is_duplicate], segments.sizes[is_duplicate])

        is_new_anchor = changes(batch["anchor"].to_numpy()[first_rows])
        periodic = batch["periodic"].to_numpy(zero_copy_only=False)[first_rows]
        candidates = first_rows[
            ~(is_new_anchor & np.roll(is_new_anchor, -1)) | periodic
        ]
        if len(candidates):
            yield _find_repeated_windows(
                segments.take(candidates), positions[candidates], window
            )


def _find_repeated_windows(
    segments: Ragged, positions: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return the spans of duplicate windows, excluding the first occurrence of each.

    Identical windows are adjacent in the suffix array, so only neighbours need comparing.
    """
    rows = segments.owners
    byte_offsets = segments.places
    order = suffix_array(segments.values, window)
    order = order[(byte_offsets + window <= segments.sizes[rows])[order]]

    ngrams = sliding_uint64(segments.values)
    ties = np.arange(1, len(order))
    for offset in (window - 8, *range(0, window - 8, 8)):
        ties = ties[ngrams[order[ties] + offset] == ngrams[order[ties - 1] + offset]]
    groups = Ragged(order, np.delete(np.arange(len(order) + 1), ties))
    first_occurrences = np.repeat(
        np.minimum.reduceat(order, groups.offsets[:-1]), groups.sizes
    )

    duplicates = order[order != first_occurrences]
    starts, ends = merge_ranges(duplicates, duplicates + 1)
    span_positions = positions[rows[starts]]
    span_positions[:, 1] += byte_offsets[starts]
    return _build_span_batch(span_positions, ends - starts + window - 1)


def _build_span_batch(positions: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    doc_ids, starts = positions.T
    return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": starts + sizes})


def _build_segments(text: Ragged, window: int) -> Segments:
    hashes = (
        sliding_uint64(text.values, padding=ANCHOR_BYTES - 8) * _GRAM_MULTIPLIERS[0]
    )
    hashes ^= hashes >> 32
    for width, multiplier in zip((8, 16), _GRAM_MULTIPLIERS[1:]):
        hashes = hashes[:-width] * multiplier + hashes[width:]
    minima = sliding_minimum(hashes, window - ANCHOR_BYTES + 1)

    starts = np.flatnonzero(text.mark_row_starts(changes(minima)))
    rows = np.searchsorted(text.offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(minima))[1:], text.offsets[rows + 1] - window + 1
    )
    chunks = Ragged.ranges(
        0 * starts, np.maximum(-((starts - ends) // _SEGMENT_WINDOWS), 0)
    )
    runs = chunks.owners
    starts = starts[runs] + _SEGMENT_WINDOWS * chunks.values
    ends = np.minimum(ends[runs], starts + _SEGMENT_WINDOWS)

    anchor_starts = np.flatnonzero(hashes == minima)
    periodic = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, ends - 1
    )
    return Segments(
        rows[runs], starts, ends - starts + window - 1, mix64(minima[starts]), periodic
    )
