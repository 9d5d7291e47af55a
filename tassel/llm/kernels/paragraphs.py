"""Extract paragraphs and embedded passages from texts and compute their MinHash band keys."""

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import Batches, Ragged, blocks, changes, sliding_minimum
from tassel.llm.kernels.cuts import span_bounds
from tassel.llm.kernels.postings import corpus_counts
from tassel.llm.kernels.words import Words, fold_ascii, mix64, set_digests, shingle_sets

UNIT_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, digest binary, keys array<bigint>"
)
SET_SCHEMA = "id bigint, keys array<bigint>, shingles binary"
SEGMENT_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, landmark bigint, digest bigint"
)
WINDOW_SCHEMA = f"{SEGMENT_SCHEMA}, segment_start bigint"
# Winnowing window size: the minimum hash among this many consecutive n-grams is a landmark.
LANDMARK_SPACING = 11


def landmark_hashes(texts: pa.Array, passage_words: int) -> Ragged:
    """Select n-gram hashes such that identical passages of ``passage_words`` words share one."""
    return _find_landmarks(Words(fold_ascii(texts)), passage_words)[0]


def cut_units(
    batches: Batches,
    min_words: int,
    passage_words: int,
    width: int,
    bands: int,
    rows: int,
) -> Batches:
    """Yield the byte range, set digest and band keys of every paragraph and embedded passage."""
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        words = Words(fold_ascii(block["text"]))
        lines = _line_starts(text, words)
        paragraphs = np.column_stack([lines[:-1], lines[1:]])[
            np.diff(lines) >= min_words
        ]
        first, end = np.concatenate(
            [paragraphs, _find_repeated_passages(block, words, passage_words)]
        ).T
        sets = words.shingles(width, first, end).distinct()
        yield pa.record_batch(
            {
                **_span_columns(block, text, words, first, end),
                "digest": set_digests(sets),
                "keys": band_keys(sets, bands, rows).to_list(),
            }
        )


def cut_segments(batches: Batches, passage_words: int) -> Batches:
    """Yield the byte range, landmark and digest of every segment with a repeated landmark.

    A window is any ``passage_words`` consecutive words, and a segment is a run of consecutive
    windows with the same landmark. Identical windows have identical landmarks, so every duplicate
    window falls in such a segment. A text shorter than a window forms a single segment and uses
    its own hash as the landmark.
    """
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        words = Words(fold_ascii(block["text"]))
        segments = _build_segments(words, passage_words)
        repeated = segments[corpus_counts(block, segments[:, 0].view(np.uint64)) > 1]
        landmarks, first, end = np.concatenate(
            [repeated, _short_text_segments(words, passage_words)]
        ).T
        yield pa.record_batch(
            {
                **_span_columns(block, text, words, first, end),
                "landmark": landmarks,
                "digest": _hash_word_ranges(words, first, end),
            }
        )


def segment_windows(batches: Batches, passage_words: int) -> Batches:
    """Yield every sliding window of the segments listed in each text's ``spans``."""
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        words = Words(fold_ascii(block["text"]))
        row_indices, starts, ends = span_bounds(block["spans"], text)
        span_starts = (text.offsets[row_indices] + starts)[starts < ends]
        segments = _build_segments(words, passage_words)
        landmarks, first, end = segments[
            np.isin(words.starts[segments[:, 1]], span_starts)
        ].T
        windows = Ragged.ranges(first, end - first - passage_words + 1)
        bounds = windows.values, windows.values + passage_words
        span_cols = _span_columns(block, text, words, *bounds)
        yield pa.record_batch(
            {
                **span_cols,
                "landmark": np.repeat(landmarks, windows.sizes),
                "digest": _hash_word_ranges(words, *bounds),
                "segment_start": np.repeat(
                    span_cols["start"][windows.offsets[:-1]], windows.sizes
                ),
            }
        )


def band_keys(sets: Ragged, bands: int, rows: int) -> Ragged:
    """Compute one LSH key per set and band of ``rows`` MinHash values. Sets must be non-empty."""
    hashes = sets.values.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = [
        np.minimum.reduceat(hashes * factor, sets.offsets[:-1])
        for factor in multipliers
    ]
    keys = np.arange(bands, dtype=np.uint64)[:, None] << 32
    for values in np.reshape(minhashes, (rows, bands, len(sets))):
        keys = mix64(keys + values)
    return Ragged(keys.T.ravel().view(np.int64), bands * np.arange(len(sets) + 1))


def listed_hashes(keys: pa.Array) -> Ragged:
    """Reinterpret a column of band key lists as unsigned 64-bit hashes."""
    key_lists = Ragged.from_list(keys)
    return key_lists.like(key_lists.values.view(np.uint64))


def span_sets(batches: Batches, width: int) -> Batches:
    """Yield the id, keys and shingle set of every span in each text's ``spans``."""
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        spans = block["spans"].flatten()
        row_indices, starts, ends = span_bounds(block["spans"], text)
        span_texts = text.slices(
            text.offsets[row_indices] + starts, ends - starts
        ).to_binary()
        yield pa.record_batch(
            {
                "id": spans.field("id"),
                "keys": spans.field("keys"),
                "shingles": shingle_sets(span_texts, width).to_binary(),
            }
        )


def _line_starts(text: Ragged, words: Words) -> np.ndarray:
    """Return the index of each line's first word, followed by the end index of the last line."""
    after_newlines = np.searchsorted(
        words.starts, np.flatnonzero(text.values == ord("\n"))
    )
    return np.union1d(after_newlines, words.offsets)


def _span_columns(
    block: pa.RecordBatch,
    text: Ragged,
    words: Words,
    first: np.ndarray,
    end: np.ndarray,
) -> dict:
    """Convert word ranges ``first:end`` to ``doc_id`` and ``start``/``end`` byte offset columns."""
    # Include trailing whitespace in a range, unless removing it would join two lines.
    lines = _line_starts(text, words)
    row_indices = np.searchsorted(words.offsets, first, side="right") - 1
    next_word_starts = np.append(words.starts, len(text.values))[end]
    joins_lines = np.isin(end, lines) & ~np.isin(first, lines)
    byte_ends = np.where(joins_lines, words.ends[end - 1], next_word_starts)
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "start": words.starts[first] - text.offsets[row_indices],
        "end": np.minimum(
            byte_ends - text.offsets[row_indices], text.sizes[row_indices]
        ),
    }


def _hash_word_ranges(words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each word range ``first:end``, which must be non-empty."""
    return words.shingles(len(words.starts), first, end).values.view(np.int64)


def _build_segments(words: Words, passage_words: int) -> np.ndarray:
    """Return one row per segment: landmark hash, first word index and exclusive end word index."""
    ngrams = words.shingles(passage_words - LANDMARK_SPACING + 1)
    is_window_start = ngrams.places + LANDMARK_SPACING <= ngrams.sizes[ngrams.owners]
    minima = ngrams.like(sliding_minimum(ngrams.values, LANDMARK_SPACING)).where(
        is_window_start
    )
    starts = words.offsets[minima.owners] + minima.places
    is_run_start = minima.mark_row_starts(changes(minima.values))
    ends = starts[np.roll(is_run_start, -1)] + passage_words
    return np.column_stack(
        [minima.values[is_run_start].view(np.int64), starts[is_run_start], ends]
    )


def _short_text_segments(words: Words, passage_words: int) -> np.ndarray:
    """Return ``_build_segments``-style rows for texts that have words but too few for a window."""
    word_counts = np.diff(words.offsets)
    is_short = (word_counts > 0) & (word_counts < passage_words)
    first = words.offsets[:-1][is_short]
    end = words.offsets[1:][is_short]
    return np.column_stack([_hash_word_ranges(words, first, end), first, end])


def _find_landmarks(
    words: Words, passage_words: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return each text's landmark hashes and the word range that each landmark covers."""
    ngram_size = passage_words - LANDMARK_SPACING + 1
    ngrams = words.shingles(ngram_size)
    row_indices = ngrams.owners
    positions = ngrams.places
    minima = sliding_minimum(ngrams.values, LANDMARK_SPACING)
    minima[positions + LANDMARK_SPACING > ngrams.sizes[row_indices]] = 0
    is_landmark = (
        ngrams.values == ~sliding_minimum(~minima[::-1], LANDMARK_SPACING)[::-1]
    )
    first = (words.offsets[row_indices] + positions)[is_landmark]
    return ngrams.where(is_landmark), first, first + ngram_size


def _find_repeated_passages(
    block: pa.RecordBatch, words: Words, passage_words: int
) -> np.ndarray:
    """Return the word ranges of consecutive repeated landmarks with the same corpus count."""
    landmarks, first, end = _find_landmarks(words, passage_words)
    counts = corpus_counts(block, landmarks.values)
    is_run_start = landmarks.mark_row_starts(changes(counts))
    return np.column_stack([first[is_run_start], end[np.roll(is_run_start, -1)]])[
        counts[is_run_start] > 1
    ]
