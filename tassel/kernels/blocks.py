"""Conversion of a task's Arrow batches to NumPy matrices.

Each row's numbers arrive in a single array column, ``values``, which transfers from the JVM twice
as fast as separate columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 50_000


def as_matrix(table: pa.Table) -> np.ndarray:
    """Convert a non-empty table's ``values`` to an (elements, rows) matrix, with NaN for null."""
    flat = table["values"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        flat.reshape(len(table), len(flat) // len(table)).T, np.float64
    )


def scale_factors(magnitudes: np.ndarray) -> np.ndarray:
    """Return power-of-two divisors that let values up to ``magnitudes`` square without overflow."""
    return np.ldexp(0.5, np.frexp(np.maximum(magnitudes, np.finfo(np.float64).tiny))[1])


def iter_segment_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(segment, matrix)`` pairs, each with up to about BLOCK_ROWS rows of one segment."""
    for table in _coalesce_batches(batches):
        segments = table["segment"].to_numpy()
        order = np.argsort(segments, kind="stable")
        segment_ids, starts, sizes = np.unique(
            segments[order], return_index=True, return_counts=True
        )
        sorted_table = table.take(order) if len(segment_ids) > 1 else table
        for segment, start, size in zip(segment_ids.tolist(), starts, sizes):
            yield segment, as_matrix(sorted_table.slice(start, size))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
