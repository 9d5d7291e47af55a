"""Scoring with decision trees and forests stored as node tables, without MLlib."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array, double_array
from tassel.functions.numbers import finite_or_null
from tassel.models.portable import collect_if_small, replicate_per_model
from tassel.operators.partitioning import broadcast_if_small

SCORES_PER_TASK = 250_000


class _TreeRoutingTable:
    """Lookup table of splits, grouped by level, and leaf votes for multiple trees.

    A traversal position is the index of a split within the current level. Once the traversal has
    ended, the position is a negated 1-based index into ``votes``.
    """

    NO_VOTE = -1

    def __init__(self, features: Sequence[str]):
        self._features = features
        self.levels: dict[int, list[tuple[int, float, list[int]]]] = defaultdict(list)
        self.votes: list[float | None] = [None]

    def add(self, tree: Mapping[int, Row], node_no: int = 1) -> int:
        """Add the subtree rooted at ``node_no`` and return the position of its root."""
        node = tree.get(node_no)
        if node is not None and node.feature is None:
            self.votes.append(node.leaf_value)
            return -len(self.votes)
        if node is None or node.feature not in self._features or node.threshold is None:
            return self.NO_VOTE
        children = [self.add(tree, 2 * node_no), self.add(tree, 2 * node_no + 1)]
        level = self.levels[node_no.bit_length()]
        level.append((self._features.index(node.feature), node.threshold, children))
        return len(level) - 1


def score_with_trees(
    df: DataFrame, nodes: DataFrame, key: str | Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return ``votes``, their mean ``probability`` and a ``prediction`` per unique key and model.

    Traversal starts at node 1 and moves from node n to 2n if the feature is at most the threshold,
    else to 2n + 1. A node without a feature is a leaf and votes its ``leaf_value``. A tree casts no
    vote if traversal reaches a missing node, an unknown feature, or a null or non-finite threshold
    or leaf value. Features must be finite.

    Each task holds all its scores in memory while aggregating votes, so pass large tables through
    ``repartition_for_scoring`` first.
    """
    keys = [key] if isinstance(key, str) else key
    nodes = nodes.withColumns(
        {name: finite_or_null(name) for name in ("threshold", "leaf_value")}
    )
    inputs = df.select(*keys, double_array(features).alias("values"))
    node_rows = collect_if_small(nodes)
    if node_rows is None:
        votes_df = _traverse_with_joins(inputs, nodes, features)
    else:
        votes_df = _traverse_with_literals(inputs, node_rows, features)
    return (
        votes_df.groupBy(*keys, "model_name")
        .agg(
            F.count("vote").cast("int").alias("votes"),
            F.avg("vote").alias("probability"),
        )
        .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
    )


def repartition_for_scoring(
    df: DataFrame, nodes: DataFrame, key: str, rows: int
) -> DataFrame:
    """Repartition by a unique key so that each task holds about ``SCORES_PER_TASK`` scores.

    ``rows`` is the maximum number of rows derived from ``df`` that each model will score. Spark
    sizes tasks by input bytes and does not account for this fan-out.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        rows * nodes.select("model_name").distinct().count() / SCORES_PER_TASK
    )
    if num_partitions <= 1:
        return df
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    # Spark would drop a shuffle identical to the previous one, then coalesce that one's partitions.
    if num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions")):
        num_partitions += 1
    return df.repartition(num_partitions, key)


def _traverse_with_literals(
    inputs: DataFrame, nodes: Sequence[Row], features: Sequence[str]
) -> DataFrame:
    """Compute each tree's ``vote`` from array literals, advancing all trees a level per projection.

    The generated code therefore grows with the depth of the trees, not with their number or size.
    """
    trees = defaultdict(dict)
    for row in nodes:
        trees[row.model_name, row.tree_no][row.node_no] = row
    routes = _TreeRoutingTable(features)
    roots = [
        {"model_name": name, "at": routes.add(trees[name, tree_no])}
        for name, tree_no in sorted(trees)
    ]

    position = F.col("at")
    state_df = inputs.select(
        "*", F.inline(constant_array(roots, "struct<model_name string, at int>"))
    )
    for _, splits in sorted(routes.levels.items()):
        feature_indices, thresholds, children = zip(*splits)
        value = F.col("values")[constant_array(feature_indices, "int")[position]]
        branch = (value > constant_array(thresholds, "double")[position]).cast("int")
        next_position = constant_array(children, "array<int>")[position][branch]
        state_df = state_df.withColumn(
            "at", F.when(position < 0, position).otherwise(next_position)
        )
    return state_df.withColumn(
        "vote", F.element_at(constant_array(routes.votes, "double"), -position)
    )


def _traverse_with_joins(
    inputs: DataFrame, nodes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each tree's ``vote`` with one join per level. Finished traversals keep their node."""
    tree_keys = ["model_name", "tree_no"]
    node_no = F.col("node_no")
    feature_idx = (
        F.array_position(constant_array(features, "string"), F.col("feature")) - 1
    )
    branch = (F.get("values", feature_idx.cast("int")) > F.col("threshold")).cast("int")
    next_state = {
        "vote": F.coalesce(
            "vote", F.when(F.col("feature").isNull(), F.col("leaf_value"))
        ),
        "node_no": F.coalesce(2 * node_no + branch, node_no),
    }
    initial_state = {
        "vote": F.lit(None).cast("double"),
        "node_no": F.lit(1).cast("bigint"),
    }
    state_df = replicate_per_model(
        inputs, nodes.select(tree_keys).distinct()
    ).withColumns(initial_state)
    for level in range(max(nodes.agg(F.max(node_no)).first()[0], 0).bit_length()):
        level_df = broadcast_if_small(
            nodes.where(node_no.between(2**level, 2 ** (level + 1) - 1))
        )
        state_df = (
            state_df.join(level_df, [*tree_keys, "node_no"], "left")
            .withColumns(next_state)
            .select(state_df.columns)
        )
    return state_df
