"""Inspect fitted binary classification trees and forests, and export them as node tables."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tassel.functions.columns import constant_array
from tassel.functions.numbers import row_sum
from tassel.runtime import new_scratch_path, create_local_df
from tassel.schema import to_ddl
from tassel.sources.tables import TABLE_TYPES


@dataclass(frozen=True)
class Node:
    """A tree node with its training label counts. Values at or below the threshold go left."""

    negatives: float
    positives: float
    feature: str | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @property
    def share(self) -> float:
        """The fraction of the node's training rows with label 1."""
        return self.positives / (self.positives + self.negatives or 1.0)

    @property
    def vote(self) -> float | None:
        """The positive rate for a leaf, or None for an internal node."""
        return None if self.children else self.share

    def paths(self) -> Iterator[tuple["Node", ...]]:
        """Yield the path from this node to each leaf, from left to right."""
        if not self.children:
            yield (self,)
        for child in self.children:
            for path in child.paths():
                yield (self, *path)

    def numbered(self, node_no: int = 1) -> Iterator[tuple[int, "Node"]]:
        """Yield ``(node_no, node)`` in preorder, where node n has children 2n and 2n + 1."""
        yield node_no, self
        for branch, child in enumerate(self.children):
            yield from child.numbered(2 * node_no + branch)


def extract_trees(spark: SparkSession, model: PipelineModel) -> list[Node]:
    """Return the root of each tree in a model whose features are all continuous.

    PySpark has no accessor for nodes, so they are read from the saved classifier. Collecting them
    is safe: the fitted model is already on the driver, and its hyperparameters bound its size.
    """
    *_, assembler, classifier = model.stages
    model_path = new_scratch_path(spark, "trees")
    classifier.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    if "treeID" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))
    trees = defaultdict(dict)
    for row in nodes_df.toLocalIterator():
        trees[row.treeID][row.id] = row
    return [
        _build_subtree(trees[tree_id], 0, assembler.getInputCols())
        for tree_id in sorted(trees)
    ]


def node_table(spark: SparkSession, model: PipelineModel, name: str) -> DataFrame:
    """Export a tree or forest as a node table for use with ``score_with_trees``."""
    rows = [
        (name, tree_no, node_no, node.feature, node.threshold, node.vote)
        for tree_no, root in enumerate(extract_trees(spark, model), start=1)
        for node_no, node in root.numbered()
    ]
    return create_local_df(spark, rows, to_ddl(TABLE_TYPES["model_nodes"]))


def extract_leaf_rules(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return one row per leaf of a single tree, with its training ``rows`` and ``positives``.

    A leaf covers values from ``<feature>_above`` (exclusive) to ``<feature>_upto`` (inclusive);
    null means unbounded. The counts were recorded during training, so no extra scan is needed.
    """
    features = model.stages[-2].getInputCols()
    bound_cols = [
        f"{name}_{suffix}" for name in features for suffix in ("above", "upto")
    ]
    (root,) = extract_trees(spark, model)
    rows = []
    for leaf_no, path in enumerate(root.paths(), start=1):
        # If two splits set the same bound, the deeper one is tighter and overwrites the other.
        bounds = {
            f"{node.feature}_{'upto' if child is node.children[0] else 'above'}": node.threshold
            for node, child in zip(path, path[1:])
        }
        leaf = path[-1]
        counts = round(leaf.negatives + leaf.positives), round(leaf.positives)
        rows.append(
            (leaf_no, *map(bounds.get, bound_cols), *counts, float(leaf.share > 0.5))
        )
    types = {"leaf_no": "int", **dict.fromkeys(bound_cols, "double")}
    types |= {"rows": "bigint", "positives": "bigint", "prediction": "double"}
    return create_local_df(spark, rows, to_ddl(types))


def score_subforests(
    model: PipelineModel, df: DataFrame, depths: Sequence[int], sizes: Sequence[int]
) -> DataFrame:
    """Return the ``probability`` of label 1 per input row, ``max_depth`` and number of ``trees``.

    Trees are grown independently and level by level, so the first n trees truncated at a given
    depth form a valid forest of that size and depth. One fit covers the whole parameter grid.
    """
    roots = extract_trees(df.sparkSession, model)
    *feature_stages, forest = model.stages
    leaf_model = PipelineModel(
        [*feature_stages, forest.copy({forest.leafCol: "leaves"})]
    )
    leaf_indices = vector_to_array(F.col("leaves")).cast("array<int>")
    exploded_depths = F.posexplode(constant_array(depths, "int")).alias(
        "depth_no", "max_depth"
    )
    votes_by_depth = [[_leaf_votes(root, depth) for root in roots] for depth in depths]
    votes = F.zip_with(
        constant_array(votes_by_depth, "array<array<double>>")[F.col("depth_no")],
        "leaves",
        lambda tree_votes, leaf_idx: tree_votes[leaf_idx],
    )
    scores_by_size = [
        F.struct(
            F.lit(size).alias("trees"),
            (row_sum(F.get("votes", idx) for idx in range(size)) / size).alias(
                "probability"
            ),
        )
        for size in sizes
    ]
    return (
        leaf_model.transform(df)
        .withColumn("leaves", leaf_indices)
        .select(*df.columns, "leaves", exploded_depths)
        .withColumn("votes", votes)
        .select(*df.columns, "max_depth", F.inline(F.array(*scores_by_size)))
    )


def _leaf_votes(root: Node, depth: int) -> list[float]:
    """Return the vote each leaf's rows would get if the tree were truncated at ``depth``."""
    return [path[: depth + 1][-1].share for path in root.paths()]


def _build_subtree(
    rows: Mapping[int, Row], node_id: int, features: Sequence[str]
) -> Node:
    row = rows[node_id]
    negatives, positives = row.impurityStats
    if row.leftChild < 0:
        return Node(negatives, positives)
    if row.split.numCategories >= 0:
        raise ValueError("A split on categories cannot be stated as a threshold")
    (threshold,) = row.split.leftCategoriesOrThreshold
    children = tuple(
        _build_subtree(rows, child, features)
        for child in (row.leftChild, row.rightChild)
    )
    return Node(
        negatives, positives, features[row.split.featureIndex], threshold, children
    )
