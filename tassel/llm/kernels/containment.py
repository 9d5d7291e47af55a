"""Rank shingles by hash so that bottom-k MinHash signatures of any length can be derived."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tassel.llm.kernels.arrays import Batches, Ragged, blocks
from tassel.llm.kernels.words import Words, fold_case_and_punctuation

SCHEMA = "id bigint, n_words bigint, size bigint, shingles array<bigint>, ranks array<bigint>"


def ranked_shingles(
    batches: Batches,
    width: int,
    bitmap: Broadcast | None = None,
    shorter: Sequence[int] = (),
) -> Batches:
    """Yield each text's distinct shingles and their ranks, optionally filtered by ``bitmap``.

    N-grams of the widths in ``shorter`` get rank 0, so every signature includes them. They do not
    count towards ``size``.
    """
    for block in blocks(batches, "text"):
        words = Words(fold_case_and_punctuation(block["text"]))
        sets = words.shingles(width).distinct()
        matches = [_filter_shingles(sets, sets.places, bitmap)]
        for length in shorter:
            ngrams = words.shingles(length).distinct()
            matches.append(
                _filter_shingles(ngrams, np.zeros(len(ngrams.values), np.int64), bitmap)
            )
        row_indices, hashes, ranks = map(np.concatenate, zip(*matches))
        order = np.argsort(row_indices, kind="stable")
        shingles = Ragged.of_sizes(
            hashes[order], np.bincount(row_indices, minlength=len(block))
        )
        yield pa.record_batch(
            {
                "id": block["id"],
                "n_words": np.diff(words.offsets),
                "size": sets.sizes,
                "shingles": shingles.to_list(),
                "ranks": shingles.like(ranks[order]).to_list(),
            }
        )


def _filter_shingles(
    sets: Ragged, ranks: np.ndarray, bitmap: Broadcast | None
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and rank of each shingle that passes the ``bitmap`` filter."""
    hashes = sets.values.view(np.int64)
    mask = np.ones(len(hashes), bool)
    if bitmap is not None:
        cells = bitmap.value[(hashes >> 6) & (len(bitmap.value) - 1)]
        mask = ((cells >> (hashes & 63)) & 1).astype(bool)
    return sets.where(mask).owners, hashes[mask], ranks[mask]
