"""Counts, means and centered sums for every pair of columns in a block of rows.

Each column is scaled by roughly its largest magnitude, so no finite value overflows.
Scale factors are powers of two, which makes rescaling exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tassel.kernels.blocks import iter_segment_blocks, scale_factors

MOMENTS = (
    "pair_count",
    "mean1",
    "mean2",
    "squares1",
    "squares2",
    "cross",
    "unit1",
    "unit2",
)
_PAIRS_PER_BATCH = 2**20
_NEGLIGIBLE_SCALE = 2.0**-200


def task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition, block by block, into partial MOMENTS per segment and column pair."""
    totals, buffered_pairs = {}, 0
    for segment, values in iter_segment_blocks(batches):
        with np.errstate(over="ignore", invalid="ignore"):
            moments = pair_moments(values)
        if segment in totals:
            moments = _merge_moments(totals[segment], moments)
        else:
            buffered_pairs += moments.shape[1]
        totals[segment] = moments
        if buffered_pairs > _PAIRS_PER_BATCH:
            yield from map(_to_record_batch, totals, totals.values())
            totals, buffered_pairs = {}, 0
    yield from map(_to_record_batch, totals, totals.values())


def pair_moments(values: np.ndarray) -> np.ndarray:
    """Compute MOMENTS for each upper-triangle column pair over the rows where both are finite.

    Four matrix products cover all pairs. Each column is first shifted by one of its own values,
    which keeps the sums small and makes them exactly zero for a constant column.
    """
    is_finite = np.isfinite(values)
    scale = scale_factors(np.abs(values).max(axis=1, initial=0.0, where=is_finite))[
        :, None
    ]
    scaled = np.where(is_finite, values / scale, 0.0)
    shift = scaled[np.arange(len(values)), is_finite.argmax(axis=1)][:, None]
    shifted = np.where(is_finite, scaled - shift, 0.0)
    mask = is_finite.astype(np.float64)

    counts = mask @ mask.T
    sums = shifted @ mask.T
    shifted_means = sums / np.maximum(counts, 1)
    raw_sum_sq = np.square(shifted) @ mask.T
    sum_sq = raw_sum_sq - sums * shifted_means
    comoments = shifted @ shifted.T - sums * shifted_means.T
    means = np.where(counts > 0, shift + shifted_means, 0.0)

    left_idx, right_idx = np.triu_indices(len(values), k=1)
    scales = np.broadcast_to(scale, counts.shape)
    moments = np.array(
        [counts, means, means.T, sum_sq, sum_sq.T, comoments, scales, scales.T]
    )
    moments = moments[:, left_idx, right_idx]
    if not is_finite.all():
        # A shift or scale taken from a row the pair excludes can cause severe precision loss.
        may_underflow = np.abs(scaled) @ mask.T < _NEGLIGIBLE_SCALE
        is_unstable = (sum_sq * (2 * counts + 2) < raw_sum_sq) | (
            may_underflow & (counts > 0)
        )
        moments[6:, moments[0] == 0] = scale_factors(0.0)
        for pair in np.flatnonzero((is_unstable | is_unstable.T)[left_idx, right_idx]):
            cols = [left_idx[pair], right_idx[pair]]
            moments[:, pair] = pair_moments(
                values[cols][:, is_finite[cols].all(axis=0)]
            )[:, 0]
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the MOMENTS of two blocks using the update of Chan, Golub and LeVeque (1979)."""
    scales = np.maximum(left[6:], right[6:])
    left = _rescale_moments(left, scales)
    right = _rescale_moments(right, scales)
    counts = left[0] + right[0]
    weight = right[0] / np.maximum(counts, 1)
    delta1, delta2 = deltas = right[1:3] - left[1:3]
    correction = (
        left[0] * weight * np.array([delta1 * delta1, delta2 * delta2, delta1 * delta2])
    )
    sums = left[3:] + right[3:] + correction
    return np.vstack([counts, left[1:3] + deltas * weight, sums, scales])


def _rescale_moments(moments: np.ndarray, scales: np.ndarray) -> np.ndarray:
    ratio1, ratio2 = moments[6:] / scales
    return moments[:6] * [
        np.ones_like(ratio1),
        ratio1,
        ratio2,
        ratio1 * ratio1,
        ratio2 * ratio2,
        ratio1 * ratio2,
    ]


def _to_record_batch(segment: int, moments: np.ndarray) -> pa.RecordBatch:
    counts, *stats = moments
    pair_ids = np.arange(len(counts), dtype=np.int32)
    columns = [np.full(len(counts), segment), pair_ids, counts.astype(np.int64), *stats]
    return pa.record_batch(columns, names=["segment", "pair_no", *MOMENTS])
