"""Exact metric-space self-join of documents using Jaccard distance on word shingles.

Pivots partition a region into Voronoi cells. If the triangle inequality allows a document to have
a match in another cell, it is replicated into a window on the boundary between the two cells.
Cells and windows become new regions and are split recursively, first across tasks while they are
large and then within a single task, until their members are compared exactly.

Unrelated texts are all at distance 1 from each other and from every pivot, so they would fall
into every window. The initial regions are therefore built from shared rare shingles, which loses
no links. Exact duplicates and instances of the same template are compared once. Regions that
pivots cannot split effectively, such as large clusters of distinct near-duplicates, are compared
in bounded-size tiles.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import with_join_hint, select_texts, exclude_documents
from tassel.llm.kernels import rare_shingles, regions
from tassel.llm.kernels.words import shingle_sets
from tassel.llm.repeats import with_repeats
from tassel.llm.set_links import (
    MEMBER_COLUMNS,
    SetJoin,
    SimilarityConfig,
    assign_subregions,
)
from tassel.llm.workspace import Workspace, settled

NUM_PIVOTS = 16
_BYTES_PER_WORD = 6


def jaccard_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, n_shingles, component_id and n_links per row.

    ``component_id`` is the minimum id in the document's connected component. Text is split on
    ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields a single
    shingle. Null texts and texts with no words yield none and are never linked, nor are rows with
    a null id. Rows that share an id count as one document.

    Counting links requires comparing every pair of distinct near-duplicates in a cluster. With
    ``count_links=False``, pairs that are already connected are skipped.
    """
    width = similarity.shingle_words
    trim_fn = partial(
        rare_shingles.trim_texts, width=width, min_percent=similarity.min_percent
    )
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        shingle_fn = partial(shingle_sets, width=width)
        counted = with_repeats(
            select_texts(docs), shingle_fn, _BYTES_PER_WORD, workspace
        )
        trimmed = workspace.store(counted.mapInArrow(trim_fn, rare_shingles.SCHEMA))
        components = MetricJoin(similarity, workspace, count_links).classes(trimmed)
        return settled(
            components.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the lowest id in each component unchanged."""
    components = jaccard_classes(docs, similarity, count_links=False)
    return exclude_documents(
        docs, components.where(F.col("doc_id") != F.col("component_id"))
    )


class MetricJoin(SetJoin):
    """Set similarity join that splits regions by pivots while doing so reduces the pair count."""

    task_pivots = NUM_PIVOTS

    def split(
        self, members: DataFrame, oversized: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split oversized regions into cells and windows, one whole level per iteration."""
        finished, unsplit = [], []
        while not oversized.isEmpty():
            assignments = self.against_pivots(
                members,
                oversized,
                NUM_PIVOTS,
                regions.find_cells,
                "cell bigint, windows array<bigint>",
            )
            regions_to_split = with_join_hint(
                self.space.store(_find_beneficial_splits(assignments))
            )
            finished.append(members.join(regions_to_split, "region", "left_anti"))
            unsplit.append(oversized.join(regions_to_split, "region", "left_anti"))
            subregions = assign_subregions(
                assignments.join(regions_to_split, "region", "left_semi")
            )
            members = self.space.store(subregions.select(MEMBER_COLUMNS))
            oversized = self.oversized(members)
        unsplit = self.space.store(reduce(DataFrame.unionByName, unsplit, oversized))
        return reduce(DataFrame.unionByName, finished, members), unsplit


def _find_beneficial_splits(assignments: DataFrame) -> DataFrame:
    """Return the regions where splitting significantly reduces the number of pairs to compare."""
    subregion_sizes = (
        assign_subregions(assignments)
        .groupBy("parent", "region")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("cell") == F.col("other")).alias("own"),
        )
    )
    cost_ratio = F.sum(F.pow("members", 2)) / F.pow(F.sum("own"), 2)
    ratios = subregion_sizes.groupBy(F.col("parent").alias("region")).agg(
        cost_ratio.alias("share")
    )
    return ratios.where(F.col("share") <= regions.MAX_SPLIT_COST_RATIO).select("region")
