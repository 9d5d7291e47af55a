"""Shingle set pruning and prefix filtering for the similarity join.

A shingle that occurs once in the corpus counts towards its set's size but never an intersection,
so it can be dropped if the original size is kept. A set with too few shared shingles cannot match.
"""

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import Batches, Ragged, blocks
from tassel.llm.kernels.postings import corpus_counts
from tassel.llm.kernels.words import set_digests, shingle_sets

SCHEMA = "id bigint, size bigint, may_link boolean, digest binary, shingles binary, keys array<bigint>"


def stored_sets(shingles: pa.Array) -> Ragged:
    """Deserialise a binary column into shingle sets."""
    return Ragged.from_binary(shingles, np.uint64)


def trim_sets(batches: Batches, min_percent: int) -> Batches:
    """Prune shingle sets, preserving their existing ``keys``."""
    for block in blocks(batches, "shingles"):
        sets = stored_sets(block["shingles"])
        _, keep_mask = _surplus_shingles(
            sets, corpus_counts(block, sets.values), min_percent
        )
        yield _build_pruned_batch(
            block["id"], sets.sizes, sets.where(keep_mask), block["keys"]
        )


def trim_texts(batches: Batches, width: int, min_percent: int) -> Batches:
    """Build and prune each text's shingle set, using its rarest shingles as join keys.

    This is prefix filtering: if a set of n shingles needs an overlap of m to match, the rarest
    overlapping shingle is among its n - m + 1 rarest, so matching sets always share a key.
    """
    for block in blocks(batches, "text"):
        sets = shingle_sets(block["text"], width)
        counts = corpus_counts(block, sets.values)
        surplus, keep_mask = _surplus_shingles(sets, counts, min_percent)
        pruned = sets.where(keep_mask)
        frequency_order = np.argsort(
            pruned.owners << 32 | counts[keep_mask], kind="stable"
        )
        ranked = pruned.like(pruned.values[frequency_order].view(np.int64))
        prefix_keys = ranked.where(pruned.places <= surplus[pruned.owners])
        yield _build_pruned_batch(
            block["doc_id"], sets.sizes, pruned, prefix_keys.to_list()
        )


def _surplus_shingles(
    sets: Ragged, counts: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's surplus of shared shingles over its minimum overlap, and a keep mask.

    The mask selects the shared shingles of sets that can reach the minimum overlap.
    """
    min_overlap = -(-sets.sizes * min_percent // 100)
    surplus = sets.where(counts > 1).sizes - min_overlap
    return surplus, (counts > 1) & np.repeat(surplus >= 0, sets.sizes)


def _build_pruned_batch(
    ids: pa.Array, sizes: np.ndarray, pruned: Ragged, keys: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "id": ids,
            "size": sizes,
            "may_link": pruned.sizes > 0,
            "digest": set_digests(pruned),
            "shingles": pruned.to_binary(),
            "keys": keys,
        }
    )
