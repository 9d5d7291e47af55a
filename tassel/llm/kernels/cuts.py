"""Remove byte ranges from texts."""

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import Batches, Ragged, blocks

SCHEMA = (
    "doc_id bigint, n_bytes bigint, kept binary, start array<bigint>, end array<bigint>"
)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def span_bounds(
    spans: pa.Array, text: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten span lists into row indices, starts and ends, clamped to each text's length."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        np.minimum(spans.flatten().field(name).to_numpy(), text.sizes[rows])
        for name in ("start", "end")
    )
    return rows, starts, ends


def cut_spans(batches: Batches) -> Batches:
    """Remove ``spans`` from each text, yielding the remaining bytes and merged removed ranges."""
    for block in blocks(batches, "text"):
        text = Ragged.from_binary(block["text"])
        rows, starts, ends = span_bounds(block["spans"], text)
        # Pad each text by one position so that ranges from adjacent rows are not merged.
        bases = text.offsets + np.arange(len(text) + 1)
        nonempty = starts < ends
        starts, ends = merge_ranges(
            (bases[rows] + starts)[nonempty], (bases[rows] + ends)[nonempty]
        )
        ranges = Ragged(starts, np.searchsorted(starts, bases))
        rows = ranges.owners

        boundaries = np.column_stack([starts - rows, ends - rows]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(text.values))
        remaining_bytes = text.values[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_before = np.append(0, np.cumsum(ends - starts))[ranges.offsets]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": text.sizes,
                "kept": Ragged(
                    remaining_bytes, text.offsets - removed_before
                ).to_binary(),
                "start": ranges.like(starts - bases[rows]).to_list(),
                "end": ranges.like(ends - bases[rows]).to_list(),
            }
        )
