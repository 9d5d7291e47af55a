"""Cluster similar sets by their candidate keys, without materializing candidate pairs.

Sets of the same size that differ only in globally unique shingles are *equivalent*, for example
exact copies or instances of one template. Equivalent sets match the same sets, so they are
deduplicated to a single representative.

Sets are partitioned into regions as *members*: rows of ``region``, ``set_id``, ``copies``,
``size``, ``shingles`` and ``tags``. Two members of a region are compared unless they share a tag,
and tags are assigned so that every candidate pair is compared in exactly one region. Each task
emits only a link count and the smallest reachable member id for each member.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.llm.components import connected_components
from tassel.llm.frames import with_join_hint, with_group_min
from tassel.llm.kernels import regions
from tassel.llm.workspace import Workspace

MEMBER_COLUMNS = ["region", "set_id", "copies", "size", "shingles", "tags"]
DEDUP_KEY = ["digest", "size"]
_CORE_PIVOTS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and per-task size limits."""

    shingle_words: int = 5
    min_percent: int = 80
    region_members: int = 1024
    region_shingles: int = 2**21


class SetJoin:
    """Set similarity self-join over shared keys, with oversized regions split into tiles.

    If ``count_links`` is false, members of an oversized region that are already known to be
    connected are not compared with each other, and ``n_links`` is omitted.
    """

    # Number of pivots each task uses to split its regions further before comparing members.
    task_pivots = 0

    def __init__(
        self,
        similarity: SimilarityConfig,
        workspace: Workspace,
        count_links: bool = False,
    ):
        self.similarity = similarity
        self.space = workspace
        self._count_links = count_links

    def classes(self, pruned_sets: DataFrame) -> DataFrame:
        """Return ``id``, ``size``, ``component_id`` and optionally ``n_links`` for each input row.

        ``pruned_sets`` must be the materialized output of ``kernels/rare_shingles.py``.
        """
        candidates = pruned_sets.where(F.col("may_link") & F.col("id").isNotNull())
        keyed_ids = candidates.select("id", *DEDUP_KEY).distinct()
        renames = {"first": "set_id", "group_size": "copies"}
        id_mapping = with_group_min(
            keyed_ids, DEDUP_KEY, F.col("id")
        ).withColumnsRenamed(renames)
        id_mapping = self.space.store(id_mapping)
        representatives = self.space.store(
            candidates.groupBy(DEDUP_KEY)
            .agg(
                F.first("shingles").alias("shingles"),
                F.min_by("keys", "id").alias("keys"),
            )
            .join(id_mapping.where(F.col("id") == F.col("set_id")), DEDUP_KEY)
        )
        linked = id_mapping.join(
            self.space.store(self._linked_sets(representatives)), "set_id"
        )
        clusters = pruned_sets.join(linked, ["id", *DEDUP_KEY], "left").select(
            "id",
            "size",
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return clusters if self._count_links else clusters.drop("n_links")

    def split(
        self, members: DataFrame, oversized: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Subclass hook to split oversized regions; return the members and regions left to tile."""
        return members, oversized

    def oversized(self, members: DataFrame) -> DataFrame:
        """Materialize the member and slice counts of regions that are too large for one task."""
        sizes = members.groupBy("region").agg(
            F.count("*").alias("members"), self._slices()
        )
        return self.space.store(sizes.where(F.col("slices") > 2))

    def against_pivots(
        self,
        members: DataFrame,
        oversized: DataFrame,
        n_pivots: int,
        judge: Callable,
        extra_schema: str,
    ) -> DataFrame:
        """Materialize the members of oversized regions with the columns computed by ``judge``.

        Pivots are sampled once per region and replicated to all of its slices.
        """
        oversized_members = members.join(with_join_hint(oversized), "region")
        sample_hash = F.xxhash64("region", "set_id")
        n_slices = F.col("slices")
        pivot_index = F.pmod(
            sample_hash, F.least(F.ceil(F.col("members") / n_slices), F.lit(n_pivots))
        )
        pivots = (
            oversized_members.groupBy("region", "slices", pivot_index.alias("pivot"))
            .agg(
                F.min_by(F.struct("set_id", "size", "shingles"), sample_hash).alias(
                    "drawn"
                )
            )
            .select(
                "region",
                "pivot",
                "drawn.*",
                F.explode(_index_range(n_slices)).alias("slice"),
            )
        )
        kernel = partial(
            regions.judge_slices, judge=judge, min_percent=self.similarity.min_percent
        )
        schema = members.select(MEMBER_COLUMNS).schema.toNullable().toDDL()
        return self.space.store(
            oversized_members.withColumn(
                "slice", F.pmod(F.xxhash64("set_id"), n_slices)
            )
            .unionByName(pivots, allowMissingColumns=True)
            .select(
                *MEMBER_COLUMNS, F.xxhash64("region", "slice").alias("slice"), "pivot"
            )
            .repartition("slice")
            .sortWithinPartitions("slice", F.asc_nulls_last("pivot"))
            .mapInArrow(kernel, f"{schema}, {extra_schema}")
        )

    def _linked_sets(self, sets: DataFrame) -> DataFrame:
        """Return ``set_id``, ``component_id`` and ``n_links`` for linked or self-similar sets."""
        n_shared = F.octet_length("shingles") / 8
        min_percent = self.similarity.min_percent
        self_similar = sets.where(
            100 * n_shared >= min_percent * (2 * F.col("size") - n_shared)
        )
        known_links = self_similar.selectExpr(
            "set_id", "set_id AS root", "copies - 1 AS n_links"
        )

        members = self.space.store(_assign_regions(sets))
        oversized = self.oversized(members)
        if not oversized.isEmpty():
            members, oversized = self.split(members, oversized)
            if self._count_links:
                tiles = _split_into_tiles(
                    members.join(with_join_hint(oversized), "region")
                )
            else:
                labeled_members = self.against_pivots(
                    members, oversized, _CORE_PIVOTS, regions.find_core, "core bigint"
                )
                core_members = labeled_members.dropna(subset="core")
                endpoints = F.explode(F.array("set_id", "core"))
                known_links = known_links.union(
                    core_members.select(endpoints, "core", F.lit(0))
                )
                tiles = self._tiles_around_cores(labeled_members)
            members = members.join(
                with_join_hint(oversized), "region", "left_anti"
            ).unionByName(tiles)

        find_links = partial(
            regions.link_members, min_percent=min_percent, n_pivots=self.task_pivots
        )
        sorted_members = members.repartition("region").sortWithinPartitions(
            "region", "set_id"
        )
        links = self.space.store(
            sorted_members.mapInArrow(find_links, regions.LINK_SCHEMA).union(
                known_links
            )
        )
        roots = connected_components(links.select("set_id", "root"), self.space)
        return (
            links.union(roots.select("node", "root", F.lit(0)))
            .groupBy("set_id")
            .agg(F.min(F.least("set_id", "root")), F.sum("n_links"))
            .toDF("set_id", "component_id", "n_links")
        )

    def _tiles_around_cores(self, members: DataFrame) -> DataFrame:
        """Build tiles covering every pair in a region, except pairs that are both in its core."""
        in_core = F.col("core").isNotNull()
        slices_by_group = members.groupBy("region", in_core.alias("in_core")).agg(
            self._slices()
        )
        slice_counts = slices_by_group.groupBy("region").agg(
            F.sum("slices").alias("slices"),
            F.sum(F.when(F.col("in_core"), 0).otherwise(F.col("slices"))).alias(
                "outer"
            ),
        )
        n_slices = F.col("slices")
        n_outer = F.col("outer")
        set_hash = F.xxhash64("set_id")
        core_cell = n_outer + F.pmod(set_hash, n_slices - n_outer)
        tile_cols = {
            "cell": F.when(in_core, core_cell).otherwise(F.pmod(set_hash, n_outer)),
            "windows": _index_range(F.when(in_core, n_outer).otherwise(n_slices)),
        }
        pending = members.join(
            with_join_hint(self.space.store(slice_counts.where(n_outer > 0))), "region"
        )
        return assign_subregions(pending.withColumns(tile_cols)).select(MEMBER_COLUMNS)

    def _slices(self) -> Column:
        """Return an aggregate for the number of slices needed so that any two fit in one task."""
        limits, n_members = self.similarity, F.count("*")
        load_factor = F.greatest(
            n_members / limits.region_members, F.sum("size") / limits.region_shingles
        )
        return F.least(F.ceil(2 * load_factor), n_members).alias("slices")


def assign_subregions(members: DataFrame) -> DataFrame:
    """Replicate each member to one subregion per pairing of its ``cell`` with one in ``windows``.

    When the two cells differ, members are tagged with their own cell so that only cross-cell pairs
    are compared. The original region is kept as ``parent``.
    """
    cell, other_cell = F.col("cell"), F.col("other")
    cross_cell_tags = F.array_append("tags", F.xxhash64("region", cell))
    return members.withColumn("other", F.explode("windows")).withColumns(
        {
            "parent": F.col("region"),
            "region": F.xxhash64(
                "region", F.least(cell, other_cell), F.greatest(cell, other_cell)
            ),
            "tags": F.when(cell == other_cell, F.col("tags")).otherwise(
                cross_cell_tags
            ),
        }
    )


def _assign_regions(sets: DataFrame) -> DataFrame:
    """Assign sets to regions so that any two sets with a common key share a region.

    A key's region id is the smallest ``set_id`` with that key, so keys shared by the same sets
    collapse into one region. A member's tags are its set's regions with smaller ids.
    """
    set_keys = sets.select("set_id", F.explode("keys").alias("key"))
    regions_by_set = (
        with_group_min(set_keys, ["key"], F.col("set_id"), min_size=2)
        .select("set_id", "first")
        .distinct()
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list("first")).alias("regions"))
    )
    return (
        sets.join(regions_by_set.hint("merge"), "set_id")
        .select("*", F.posexplode("regions").alias("earlier", "region"))
        .withColumn("tags", F.slice("regions", 1, F.col("earlier")))
        .select(MEMBER_COLUMNS)
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each region into its ``slices`` and build a tile for every pair of slices."""
    n_slices = F.col("slices")
    tile_cols = {
        "cell": F.pmod(F.xxhash64("set_id"), n_slices),
        "windows": _index_range(n_slices),
    }
    return assign_subregions(members.withColumns(tile_cols)).select(MEMBER_COLUMNS)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)
