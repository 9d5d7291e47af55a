"""Exact Jaccard similarity comparisons within a region of bounded size.

Sets are pruned to their shared shingles, so the original ``sizes`` are passed separately.
"""

from collections.abc import Callable
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import (
    Batches,
    Ragged,
    blocks,
    changes,
    run_offsets,
    iter_key_runs,
    rebatch_by_key,
)

LINK_SCHEMA = "set_id bigint, root bigint, n_links bigint"
# Split a region only if the partitions together contain at most this fraction of its pairs.
MAX_SPLIT_COST_RATIO = 0.8
_MATRIX_CELLS = 2**22
_ROUNDING_TOLERANCE = 1e-9


def intersection_sizes(sets: Ragged, targets: np.ndarray | None = None) -> np.ndarray:
    """Return intersection sizes between every set and those at ``targets`` (default: all)."""
    targets = np.arange(len(sets)) if targets is None else targets
    order = np.argsort(sets.values, kind="stable")
    is_run_start = changes(sets.values[order])
    is_shared = ~is_run_start
    is_shared[:-1] |= is_shared[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    sizes = np.zeros((len(sets), len(targets)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sets) + 1
    for start, end in pairwise(run_offsets(columns // chunk_width)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % chunk_width] = 1
        sizes += (incidence @ incidence[targets].T).astype(np.int64)
    sizes[targets, np.arange(len(targets))] = sets.sizes[targets]
    return sizes


def assign_voronoi_cells(
    sets: Ragged, sizes: np.ndarray, pivots: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's Voronoi cell and a mask of the cells that may contain a match.

    By the triangle inequality, such a cell's pivot is at most twice the match radius further away
    than the nearest pivot. Pivots close to an earlier one add no separation and are skipped.
    """
    radius = 1 - min_percent / 100
    overlap = intersection_sizes(sets, pivots)
    distances = 1 - overlap / (sizes[:, None] + sizes[pivots] - overlap)
    selected = []
    for index, pivot in enumerate(pivots):
        if (distances[pivot, selected] > 3 * radius).all():
            selected.append(index)
    distances = distances[:, selected]
    max_distance = (
        distances.min(axis=1, keepdims=True) + 2 * radius + _ROUNDING_TOLERANCE
    )
    return distances.argmin(axis=1), distances <= max_distance


def judge_slices(
    batches: Batches, judge: Callable[..., dict], min_percent: int
) -> Batches:
    """Apply ``judge`` to each ``slice`` and append the columns it returns.

    Pivot rows must come first in each slice and are dropped from the output.
    """
    for batch in rebatch_by_key(blocks(batches, "shingles"), "slice"):
        for _, rows in iter_key_runs([batch], "slice"):
            pivots = np.arange(len(rows) - rows["pivot"].null_count)
            sets = Ragged.from_binary(rows["shingles"], np.uint64)
            for name, column in judge(rows, sets, pivots, min_percent).items():
                rows = rows.append_column(name, column)
            yield rows.drop_columns(["slice", "pivot"])[len(pivots) :]


def find_cells(
    rows: pa.RecordBatch, sets: Ragged, pivots: np.ndarray, min_percent: int
) -> dict:
    """Return each row's Voronoi ``cell`` and the cells that may contain a match (``windows``)."""
    cells, windows = assign_voronoi_cells(
        sets, rows["size"].to_numpy(), pivots, min_percent
    )
    candidate_cells = Ragged.of_sizes(windows.nonzero()[1], windows.sum(axis=1))
    return {"cell": pa.array(cells), "windows": candidate_cells.to_list()}


def find_core(
    rows: pa.RecordBatch, sets: Ragged, pivots: np.ndarray, min_percent: int
) -> dict:
    """Return a ``core`` column with the root ID of the largest connected component of pivots.

    The value is null for rows that match no pivot in that component.
    """
    adjacency = _link_matrix(sets, rows["size"].to_numpy(), pivots, min_percent)
    roots = _component_roots(adjacency[pivots])
    core_root = np.bincount(roots).argmax()
    ids = rows["set_id"].to_numpy()
    is_unmatched = ~adjacency[:, roots == core_root].any(axis=1)
    return {"core": pa.array(np.full(len(ids), ids[core_root]), mask=is_unmatched)}


def link_members(batches: Batches, min_percent: int, n_pivots: int) -> Batches:
    """Yield the component root (minimum ID) and link count of each matched set in each region.

    Input must be sorted by region and ID. Pairs that share a tag are compared in another region.
    """
    for batch in rebatch_by_key(blocks(batches, "shingles"), "region"):
        sets = Ragged.from_binary(batch["shingles"], np.uint64)
        tags = Ragged.from_list(batch["tags"])
        ids, copies, sizes = (
            batch[name].to_numpy() for name in ("set_id", "copies", "size")
        )
        roots = ids.copy()
        n_links = np.zeros(len(ids), np.int64)
        for start, end in pairwise(run_offsets(batch["region"].to_numpy())):
            rows = np.arange(start, end)
            candidates = rows[:, None] != rows
            if tags.offsets[end] > tags.offsets[start]:
                candidates &= intersection_sizes(tags.take(rows)) == 0
            adjacency = _find_similar_pairs(
                sets.take(rows), sizes[rows], candidates, min_percent, n_pivots
            )
            if adjacency.any():
                roots[rows], n_links[rows] = (
                    ids[rows][_component_roots(adjacency)],
                    adjacency @ copies[rows],
                )
        result = pa.record_batch({"set_id": ids, "root": roots, "n_links": n_links})
        yield result.filter(n_links > 0)


def _find_similar_pairs(
    sets: Ragged,
    sizes: np.ndarray,
    candidates: np.ndarray,
    min_percent: int,
    n_pivots: int,
) -> np.ndarray:
    """Return a mask of matching candidate pairs, partitioning by pivot while that reduces cost."""
    if not candidates.any():
        return candidates
    if 0 < n_pivots < len(sets):
        pivots = np.linspace(0, len(sets) - 1, n_pivots).astype(np.int64)
        cells, windows = assign_voronoi_cells(sets, sizes, pivots, min_percent)
        partitions = {
            (a, b): np.flatnonzero(
                (cells == a) & windows[:, b] | (cells == b) & windows[:, a]
            )
            for a, b in combinations_with_replacement(range(windows.shape[1]), 2)
        }
        if (
            sum(len(rows) ** 2 for rows in partitions.values())
            <= MAX_SPLIT_COST_RATIO * len(sets) ** 2
        ):
            adjacency = np.zeros_like(candidates)
            for (a, b), rows in partitions.items():
                grid = np.ix_(rows, rows)
                pair_mask = candidates[grid] & (
                    (cells[rows, None] == cells[rows]) == (a == b)
                )
                adjacency[grid] |= _find_similar_pairs(
                    sets.take(rows), sizes[rows], pair_mask, min_percent, n_pivots
                )
            return adjacency
    return candidates & _link_matrix(sets, sizes, np.arange(len(sets)), min_percent)


def _link_matrix(
    sets: Ragged, sizes: np.ndarray, targets: np.ndarray, min_percent: int
) -> np.ndarray:
    overlap = intersection_sizes(sets, targets)
    return 100 * overlap >= min_percent * (sizes[:, None] + sizes[targets] - overlap)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's connected component, given a symmetric matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
