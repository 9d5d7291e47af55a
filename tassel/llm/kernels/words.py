"""Vectorised 64-bit hashing of words and word shingles for a block of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tassel.llm.kernels.arrays import Ragged

SPACE_BYTE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def fold_ascii(texts: pa.Array, separators: str = string.whitespace) -> Ragged:
    """Return UTF-8 bytes with ASCII letters lowercased and separators replaced by spaces."""
    table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    text = Ragged.from_binary(texts)
    return text.like(np.frombuffer(text.values.tobytes().translate(table), np.uint8))


def fold_case_and_punctuation(texts: pa.Array) -> Ragged:
    """Return UTF-8 bytes with all scripts case-folded and ASCII punctuation replaced by spaces."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    return fold_ascii(lowercased, string.whitespace + string.punctuation)


class Words:
    """Word boundaries and hashes for normalised texts, indexed across the whole block.

    Word ``i`` spans bytes ``starts[i]:ends[i]``, and text ``t`` contains words
    ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, normalised: Ragged):
        is_word_byte = normalised.values != SPACE_BYTE
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[normalised.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, normalised.offsets)

        # Polynomial rolling hash: prefix sums of hash * base^i give any word range's hash in O(1).
        powers = np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(
            np.append(np.uint64(0), self._hashes(normalised.values) * powers)
        )
        self._inverses = np.cumprod(
            np.full(len(powers), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def shingles(
        self, width: int, start: np.ndarray | None = None, end: np.ndarray | None = None
    ) -> Ragged:
        """Hash every ``width``-word shingle in each text, or in the word ranges ``start:end``.

        A range shorter than ``width`` produces a single shingle, and an empty range produces none.
        """
        if start is None:
            start, end = self.offsets[:-1], self.offsets[1:]
        counts = np.maximum(end - start - width + 1, end > start)
        shingle_starts = Ragged.ranges(start, counts)
        shingle_ends = np.minimum(shingle_starts.values + width, np.repeat(end, counts))
        sums = self._sums[shingle_ends] - self._sums[shingle_starts.values]
        return shingle_starts.like(mix64(sums * self._inverses[shingle_starts.values]))

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        lengths = self.ends - self.starts
        chunks = Ragged.ranges(np.zeros_like(lengths), (lengths + 7) >> 3)
        positions = np.repeat(self.starts, chunks.sizes) + 8 * chunks.values
        remaining = (np.repeat(self.ends, chunks.sizes) - positions).astype(np.uint64)
        content = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(mix64(mix64(content) + remaining), chunks.offsets[:-1])


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles after ASCII lowercasing and whitespace splitting."""
    return Words(fold_ascii(texts)).shingles(width).distinct()


def set_digests(sets: Ragged) -> pa.Array:
    """Return an order-independent 16-byte digest of each set of hashes."""
    halves = [
        np.diff(np.cumsum(np.append(np.uint64(0), values))[sets.offsets])
        for values in (sets.values, mix64(sets.values))
    ]
    return Ragged(
        np.column_stack(halves).ravel(), 2 * np.arange(len(sets) + 1)
    ).to_binary()
