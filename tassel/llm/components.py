"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Between iterations, each task contracts its edges locally, which greatly reduces their number.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import with_group_min
from tassel.llm.kernels import stars
from tassel.llm.workspace import Workspace

TASK_EDGES = 2**20


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a materialized mapping of each non-root ``node`` to its component's smallest id, ``root``.

    ``edges`` is a materialized table of two node id columns. Even long chains need few iterations.
    """
    edges = workspace.store(_contract_edges(edges))
    while not _is_star_forest(edges):
        for step in (_large_star_step, _small_star_step, _contract_edges):
            edges = workspace.store(step(edges))
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges from a larger ``node`` to a smaller ``root``, keeping connectivity."""
    coalesced = edges.toDF("node", "root").coalesce(edges.count() // TASK_EDGES + 1)
    return coalesced.mapInArrow(
        partial(stars.contract, max_edges=TASK_EDGES), stars.SCHEMA
    ).distinct()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("centre", "node")
    neighbors = with_group_min(symmetric_edges, ["centre"], F.col("node"))
    larger_neighbors = neighbors.where(F.col("node") > F.col("centre"))
    return larger_neighbors.select("node", F.least("centre", "first").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    neighbors = with_group_min(edges, ["node"], F.col("root"))
    source_node = F.when(F.col("root") == F.col("first"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbors.select(source_node.alias("node"), "first")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("hangs") == 1) & (F.col("degree") > 1)).count() == 0
