"""Executor-side kernels for fitting many logistic regression models at once.

Example matrices have one row per feature, followed by a row of labels.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tassel.kernels.blocks import iter_segment_blocks, scale_factors
from tassel.kernels.newton import NewtonSolver, Scaling, loss_sums

BLOCK_SCHEMA = "segment bigint, examples binary"
SUMS_SCHEMA = "probe bigint, slot bigint, amount double"


class LossRequest(NamedTuple):
    """A request to evaluate ``loss_sums`` at the given weights over the given segments."""

    segments: Sequence[int]
    scaling: Scaling
    weights: np.ndarray


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into binary blocks that later passes can read at memory-copy speed."""
    for segment, examples in iter_segment_blocks(batches):
        yield pa.record_batch({"segment": [segment], "examples": [examples.tobytes()]})


def probe_blocks(
    probes: Mapping[int, LossRequest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Evaluate all loss requests on a partition's blocks, yielding one row per request and sum."""
    probe_ids_by_segment = defaultdict(list)
    for probe_id, probe in probes.items():
        for segment in probe.segments:
            probe_ids_by_segment[segment].append(probe_id)

    totals = defaultdict(float)
    for batch in batches:
        for segment, block in zip(batch["segment"].to_pylist(), batch["examples"]):
            probe_ids = probe_ids_by_segment[segment]
            results = _evaluate_block(
                block.as_buffer(), [probes[probe_id] for probe_id in probe_ids]
            )
            for probe_id, sums in zip(probe_ids, results):
                totals[probe_id] += sums
    for probe_id, sums in totals.items():
        slots = np.arange(len(sums))
        yield pa.record_batch(
            {"probe": np.full(len(sums), probe_id), "slot": slots, "amount": sums}
        )


def fit_in_memory(examples: np.ndarray, penalty: float) -> tuple | None:
    """Fit an L2-regularized model, or return None unless both classes are present.

    The result holds the row count, positive count, objective, intercept and unscaled coefficients.
    """
    features, labels = examples[:-1], examples[-1]
    num_rows = len(labels)
    num_positives = int(labels.sum())
    if not 0 < num_positives < num_rows:
        return None
    has_variance = features.min(axis=1) < features.max(axis=1)
    scales = scale_factors(np.abs(features).max(axis=1))
    scaled = features / scales[:, None]
    scaling = Scaling.of(
        scales, scaled.mean(axis=1), scaled.std(axis=1, ddof=1), has_variance
    )
    design = scaling.design(features)
    solver = NewtonSolver(num_rows, num_positives, len(features), penalty, l1_share=0.0)
    while not solver.done:
        solver.advance(loss_sums(design, labels, solver.trial))
    return num_rows, num_positives, solver.objective, *scaling.raw_terms(solver.best)


def _evaluate_block(
    block: pa.Buffer, probes: Sequence[LossRequest]
) -> Iterator[np.ndarray]:
    if not probes:
        return
    examples = np.frombuffer(block).reshape(len(probes[0].weights), -1)
    # Fits on the same rows are consecutive and share a scaling, so one cache entry is enough.
    get_design = lru_cache(maxsize=1)(lambda scaling: scaling.design(examples[:-1]))
    for probe in probes:
        yield loss_sums(get_design(probe.scaling), examples[-1], probe.weights)
