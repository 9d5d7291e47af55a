"""Partition-local star contraction for connected components."""

import numpy as np
import pyarrow as pa

from tassel.llm.kernels.arrays import Batches

SCHEMA = "node bigint, root bigint"


def contract(batches: Batches, max_edges: int) -> Batches:
    """Contract chunks of about ``max_edges`` edges into star graphs, preserving connectivity."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= max_edges:
            yield _to_star_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _to_star_edges(pa.concat_batches(buffered))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in edges.columns], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
