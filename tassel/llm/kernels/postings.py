"""Pack hashes by bucket so that a shuffle moves a few bytes per hash instead of a full row.

The top bits of a hash select its bucket, and the next 32 bits are its key within that bucket.
Hashes that collide on all of these bits are counted together, so counts may be overestimated but
never underestimated.
"""

from collections.abc import Callable
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tassel.llm.kernels.arrays import (
    Batches,
    Ragged,
    blocks,
    changes,
    run_offsets,
    iter_key_runs,
    rebatch_by_key,
)
from tassel.llm.kernels.words import mix64

PACKET_SCHEMA = "bucket bigint, keys binary, values binary"
TOTAL_SCHEMA = f"{PACKET_SCHEMA}, postings bigint"
REPLY_SCHEMA = "id bigint, repeats binary"

HashFunction = Callable[[pa.Array], Ragged]

_REPLY_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_LOW_32_MASK = 2**32 - 1
_BLOCKS_PER_FLUSH = 4
_REPLIES_PER_BATCH = 2**20


def tally(batches: Batches, hashes_of: HashFunction, bucket_bits: int) -> Batches:
    """Yield packets of distinct keys and partial counts, aggregated a few blocks at a time."""
    for chunk in batched(blocks(batches, "content"), _BLOCKS_PER_FLUSH):
        hashes = np.concatenate([hashes_of(block["content"]).values for block in chunk])
        keys = np.sort(hashes >> (32 - bucket_bits))
        offsets = run_offsets(keys)
        yield _build_packets(keys[offsets[:-1]], np.diff(offsets).astype(np.uint32))


def add_up(batches: Batches) -> Batches:
    """Merge partial counts, sorted by bucket, into one packet of repeated keys per bucket."""
    for bucket, parts in groupby(
        iter_key_runs(blocks(batches, "keys"), "bucket"), itemgetter(0)
    ):
        keys = counts = np.empty(0, np.uint64)
        for _, part in parts:
            keys = np.concatenate([keys, _unpack_column(part, "keys")])
            packed = np.sort(
                keys << 32 | np.concatenate([counts, _unpack_column(part, "values")])
            )
            run_starts = np.flatnonzero(changes(packed >> 32))
            keys = packed[run_starts] >> 32
            counts = np.minimum(
                np.add.reduceat(packed & _LOW_32_MASK, run_starts), _LOW_32_MASK
            )
        yield pa.record_batch(
            {
                "bucket": [bucket],
                "keys": [keys[counts > 1].astype(np.uint32).tobytes()],
                "values": [counts[counts > 1].astype(np.uint32).tobytes()],
                "postings": [int(counts.sum())],
            }
        )


def post(batches: Batches, hashes_of: HashFunction, bucket_bits: int) -> Batches:
    """Yield packets of postings, each pairing a key with the id of a row that contains it."""
    for chunk in batched(blocks(batches, "content"), _BLOCKS_PER_FLUSH):
        block_hashes = [hashes_of(block["content"]) for block in chunk]
        keys = np.concatenate([hashes.values for hashes in block_hashes]) >> (
            32 - bucket_bits
        )
        ids = [
            np.repeat(block["id"].to_numpy(), hashes.sizes)
            for block, hashes in zip(chunk, block_hashes)
        ]
        order = _argsort_buckets(keys >> 32)
        yield _build_packets(keys[order], np.concatenate(ids)[order])


def reply(batches: Batches, row_buckets: int) -> Batches:
    """Join the postings of repeated keys to their counts and yield packets bucketed by row id.

    Within each key bucket of the input, the totals must precede the postings.
    """
    ids, replies = [], []
    for bucket, part in iter_key_runs(blocks(batches, "keys"), "bucket"):
        if n_totals := part["is_total"].true_count:
            repeated_keys = _unpack_column(part[:1], "keys")
            counts = _unpack_column(part[:1], "values")
        if not len(repeated_keys):
            continue
        keys = _unpack_column(part[n_totals:], "keys")
        positions = np.minimum(
            np.searchsorted(repeated_keys, keys), len(repeated_keys) - 1
        )
        (match_indices,) = (repeated_keys[positions] == keys).nonzero()
        key_counts = np.empty(len(match_indices), _REPLY_DTYPE)
        key_counts["key"] = keys[match_indices].astype(np.uint64) | bucket << 32
        key_counts["count"] = counts[positions[match_indices]]
        ids.append(_unpack_column(part[n_totals:], "values", np.int64)[match_indices])
        replies.append(key_counts)
        if sum(map(len, ids)) >= _REPLIES_PER_BATCH:
            yield _build_reply_packets(
                np.concatenate(ids), np.concatenate(replies), row_buckets
            )
            ids, replies = [], []
    if ids:
        yield _build_reply_packets(
            np.concatenate(ids), np.concatenate(replies), row_buckets
        )


def deliver(batches: Batches) -> Batches:
    """Group the key counts in reply packets by row id. Input must be sorted by bucket."""
    for batch in rebatch_by_key(blocks(batches, "keys"), "bucket"):
        ids = _unpack_column(batch, "keys", np.int64)
        order = np.argsort(ids, kind="stable")
        rows = Ragged(
            _unpack_column(batch, "values", _REPLY_DTYPE)[order],
            run_offsets(ids[order]),
        )
        yield pa.record_batch(
            {"id": ids[order[rows.offsets[:-1]]], "repeats": rows.to_binary()}
        )


def corpus_counts(block: pa.RecordBatch, hashes: np.ndarray) -> np.ndarray:
    """Look up each hash's corpus-wide count in the block's ``repeats`` column, defaulting to 1."""
    replies = Ragged.from_binary(block["repeats"], _REPLY_DTYPE).values
    keys = hashes >> (32 - (pc.max(block["bucket_bits"]).as_py() or 0))
    positions = pc.index_in(keys, value_set=pa.array(replies["key"].copy())).fill_null(
        -1
    )
    return np.append(replies["count"].astype(np.int64), 1)[positions.to_numpy()]


def _build_packets(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    packets = Ragged(keys.astype(np.uint32), run_offsets(keys >> 32))
    return pa.record_batch(
        {
            "bucket": (keys[packets.offsets[:-1]] >> 32).astype(np.int64),
            "keys": packets.to_binary(),
            "values": packets.like(values).to_binary(),
        }
    )


def _unpack_column(packets: pa.RecordBatch, column: str, dtype=np.uint32) -> np.ndarray:
    return Ragged.from_binary(packets[column], dtype).values


def _build_reply_packets(
    ids: np.ndarray, replies: np.ndarray, row_buckets: int
) -> pa.RecordBatch:
    buckets = mix64(ids.view(np.uint64)) % row_buckets
    order = _argsort_buckets(buckets)
    packets = Ragged(ids[order], run_offsets(buckets[order]))
    return pa.record_batch(
        {
            "bucket": buckets[order[packets.offsets[:-1]]].astype(np.int64),
            "keys": packets.to_binary(),
            "values": packets.like(replies[order]).to_binary(),
        }
    )


def _argsort_buckets(buckets: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit bucket ids, packing each with its index for speed."""
    return (
        np.sort(buckets << 32 | np.arange(len(buckets), dtype=np.uint64)) & _LOW_32_MASK
    )
