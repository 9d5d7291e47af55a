"""Ragged NumPy arrays and helpers for splitting and regrouping Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 2**20

Batches = Iterable[pa.RecordBatch]


class Ragged:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @staticmethod
    def of_sizes(values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return Ragged(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @staticmethod
    def ranges(starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build rows where row ``i`` holds ``sizes[i]`` consecutive integers from ``starts[i]``."""
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return Ragged(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @staticmethod
    def from_binary(array: pa.Array, dtype=np.uint8) -> "Ragged":
        """Read a string or binary column as ``dtype`` elements. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @staticmethod
    def from_list(array: pa.Array, missing: int = 0) -> "Ragged":
        """Read integer lists. Null lists become empty rows and null elements become ``missing``."""
        sizes = pc.list_value_length(array).fill_null(0).to_numpy()
        return Ragged.of_sizes(array.flatten().fill_null(missing).to_numpy(), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def like(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and new values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def slices(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Copy possibly overlapping slices of ``values`` into new rows."""
        indices = Ragged.ranges(starts, sizes)
        return indices.like(self.values[indices.values])

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.slices(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.like(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(
            sorted_rows.mark_row_starts(changes(sorted_rows.values))
        )

    def mark_row_starts(self, mask: np.ndarray) -> np.ndarray:
        """Set the per-value ``mask`` to True, in place, at the first value of every row."""
        mask[self.offsets[:-1][self.sizes > 0]] = True
        return mask

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each forward window of ``width`` values, truncated at the array end."""
    result, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        result[:-step] = np.minimum(result[:-step], result[step:])
        covered += step
    return result


def blocks(batches: Batches, column: str, max_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches at row boundaries into blocks with about ``max_bytes`` in ``column``."""
    for batch in batches:
        if pa.types.is_list(batch[column].type):
            sizes = 4 * pc.list_value_length(batch[column]).fill_null(0).to_numpy()
        else:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        for start, end in pairwise(run_offsets(block_ids)):
            yield batch[start:end]


def iter_key_runs(batches: Batches, key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever ``key`` changes. A run that spans batches yields multiple slices."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            yield int(keys[start]), batch[start:end]


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if keys[-1] != pending_key and (pending or last_group_start):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
