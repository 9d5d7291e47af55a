"""Detect short benchmark items inside long documents using size-partitioned MinHash search.

An item fully contained in a long document has near-zero Jaccard similarity with it, so no single
MinHash configuration works for all lengths. Documents and items are therefore partitioned by size
in powers of two. For each pair of partitions, the containment threshold determines a minimum
overlap, which in turn determines the bottom-k MinHash signature length. Pairs whose signatures
share a value become candidates and are verified by computing their exact containment.

Matching ignores case and ASCII punctuation. The corpus is scanned once and is not shuffled: a
bounded-size bitmap filters out shingles that cannot belong to any item.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import (
    select_texts_with_id,
    with_join_hint,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from tassel.llm.kernels import containment
from tassel.llm.workspace import Workspace, settled

# At 64 bits per cell, the bitmap uses at most 16 MiB. A larger benchmark raises its false
# positive rate, which lets more shingles through but does not affect the results.
MAX_BITMAP_CELLS = 2**21
_CELLS_PER_SHINGLE = 16
# A shingle shared by more items than this is boilerplate and is weak evidence for any one item.
_COMMON_SHINGLE_THRESHOLD = 8


@dataclass(frozen=True)
class ContainmentSearch:
    """Shingle width, containment threshold and false negative rate for leak detection."""

    shingle_words: int = 5
    min_percent: int = 80
    # Probability of missing a pair exactly at the threshold, for worst-case sizes.
    miss_chance: float = 1e-6

    def least_overlap(self, item_size: Column) -> Column:
        """Return the minimum number of an item's shingles that a document must contain."""
        return F.ceil(item_size * self.min_percent / 100)

    def item_signature_length(self, item_size: Column) -> Column:
        """Return the item signature length guaranteed to include the smallest shared hash."""
        return item_size - self.least_overlap(item_size) + 1

    def document_signature_length(
        self, partition: Column, item_partition: Column
    ) -> Column:
        """Return the document signature length that bounds the miss rate by ``miss_chance``.

        The smallest of m shared hashes falls outside the first k of n with probability at most
        (1 - k / n) ** m. Here n is the document partition's upper size bound, and m is derived
        from the item partition's lower size bound.
        """
        min_overlap = self.least_overlap(F.pow(2.0, item_partition))
        return F.ceil(
            F.pow(2.0, partition + 1) * (1 - F.pow(self.miss_chance, 1 / min_overlap))
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return one row per document and contained item: doc_id, item_id, n_items, containment.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items with identical shingles are
    deduplicated and reported with their minimum id and count. Null texts and texts with no words
    never match. An item shorter than one shingle matches documents that contain all of its words
    consecutively.
    """
    spark = docs.sparkSession
    shingle_fn = partial(containment.ranked_shingles, width=search.shingle_words)
    with Workspace(spark, "decontamination") as workspace:
        item_texts = benchmark.select(
            F.col("item_id").cast("bigint").alias("id"), text_or_empty().alias("text")
        )
        items = workspace.store(
            item_texts.mapInArrow(shingle_fn, containment.SCHEMA)
            .where(F.col("size") > 0)
            .groupBy(
                F.col("shingles").alias("item_shingles"),
                F.col("size").alias("item_size"),
            )
            .agg(
                F.min("id").alias("item_id"),
                F.count("*").alias("n_items"),
                F.min("n_words").alias("n_words"),
            )
            .withColumn("item_key", F.xxhash64("item_shingles"))
        )
        bitmap = spark.sparkContext.broadcast(_build_shingle_bitmap(items))
        lengths = (
            items.select("n_words")
            .where(F.col("n_words") < search.shingle_words)
            .distinct()
        )
        short_widths = sorted(row.n_words for row in lengths.collect())
        probes = workspace.store(
            select_texts_with_id(docs)
            .toDF("id", "text")
            .mapInArrow(
                partial(shingle_fn, bitmap=bitmap, shorter=short_widths),
                containment.SCHEMA,
            )
            .select(
                F.col("id").alias("doc_id"),
                _size_partition(F.col("size")).alias("partition"),
                F.inline(F.arrays_zip("shingles", "ranks")).alias("shingle", "rank"),
            )
        )
        candidates = _find_candidate_pairs(
            probes, _build_signatures(items, search, workspace), search
        )
        return settled(_verified(candidates, probes, items, search))


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return doc_id, contaminated, n_items, item_id and containment for each input row.

    The reported item is the one with the highest containment, with ties broken by lowest item id.
    Rows with a null id are never flagged.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    leaks_per_doc = (
        find_leaks(docs, benchmark, search)
        .groupBy("doc_id")
        .agg(
            F.sum("n_items").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    flagged = select_texts(docs).join(leaks_per_doc, "doc_id", "left")
    return flagged.fillna(0, ["n_items", "containment"]).select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "containment",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, leaving the other rows unchanged."""
    return exclude_documents(docs, find_leaks(docs, benchmark, search))


def _build_signatures(
    items: DataFrame, search: ContainmentSearch, workspace: Workspace
) -> DataFrame:
    """Materialize one row per signature value: ``item_key``, ``item_partition``, ``shingle``.

    A common shingle, such as part of an instruction, would pair every item that has it with every
    document that has it. Common shingles are therefore sorted last, by ascending frequency, and
    enter a signature only if the item has too few other shingles. The item's partition is derived
    from the overlap that those other shingles must provide.
    """
    exploded = F.posexplode("item_shingles").alias("place", "shingle")
    shingles = items.select("item_key", "item_size", exploded)
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    common_shingles = workspace.store(
        frequencies.where(F.col("uses") > _COMMON_SHINGLE_THRESHOLD)
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("uses", "place", "shingle"))
    )["shingle"]
    ordered = (
        shingles.join(with_join_hint(common_shingles), "shingle", "left")
        .groupBy("item_key", "item_size")
        .agg(sorted_shingles.alias("shingles"), F.count("uses").alias("n_stock"))
    )
    item_size = F.col("item_size")
    rare_overlap = search.least_overlap(item_size) - F.col("n_stock")
    effective_size = F.greatest(
        F.floor(rare_overlap * 100 / search.min_percent), F.lit(1)
    )
    signature = F.slice("shingles", 1, search.item_signature_length(item_size))
    return workspace.store(
        ordered.select(
            "item_key",
            _size_partition(effective_size).alias("item_partition"),
            F.explode(signature).alias("shingle"),
        )
    )


def _find_candidate_pairs(
    probes: DataFrame, signatures: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Find document-item pairs whose signatures collide at the length set by their partitions."""
    length = search.document_signature_length(
        F.col("partition"), F.col("item_partition")
    )
    collisions = probes.join(with_join_hint(signatures), "shingle").where(
        F.col("rank") < length
    )
    return collisions.select("doc_id", "item_key").distinct()


def _verified(
    candidates: DataFrame,
    probes: DataFrame,
    items: DataFrame,
    search: ContainmentSearch,
) -> DataFrame:
    """Compute each candidate pair's exact containment and keep those that meet the threshold.

    The cost per pair scales with the item's size, so even a document that contains the entire
    benchmark is cheap to verify.
    """
    return (
        candidates.join(with_join_hint(items), "item_key")
        .withColumn("shingle", F.explode("item_shingles"))
        .join(probes.hint("merge"), ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "item_key", "item_id", "n_items", "item_size")
        .count()
        .where(F.col("count") >= search.least_overlap(F.col("item_size")))
        .withColumn("containment", F.col("count") / F.col("item_size"))
        .select("doc_id", "item_id", "n_items", "containment")
    )


def _size_partition(size: Column) -> Column:
    """Return the partition p such that 2 ** p <= size < 2 ** (p + 1)."""
    return F.length(F.bin(size)) - 1


def _build_shingle_bitmap(items: DataFrame) -> np.ndarray:
    """Build a bitmap filter with a bit set for every item shingle."""
    shingles = items.select(F.explode("item_shingles").alias("shingle"))
    n_cells = min(
        1 << (_CELLS_PER_SHINGLE * shingles.count()).bit_length(), MAX_BITMAP_CELLS
    )
    nonzero_cells = (
        shingles.groupBy(
            F.shiftright("shingle", 6).bitwiseAND(n_cells - 1).alias("cell")
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, int(shingle & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap
