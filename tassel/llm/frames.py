"""DataFrame transformations and column expressions shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.operators.partitioning import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 32 * 2**20
# A bitmask with one bit per salt must fit in a bigint.
_NUM_SALTS = 64
# Maximum number of rows in an id bitmap. At two bigints per row, this is 16 MiB.
_BITMAP_CELLS = 2**20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, which cannot be compared."""
    return select_texts(docs).where(F.col("doc_id").isNotNull())


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small, otherwise a sort-merge join."""
    maybe_broadcast = broadcast_if_small(df, MAX_BROADCAST_BYTES)
    return df.hint("merge") if maybe_broadcast is df else maybe_broadcast


def with_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join a materialized table that covers only a subset of ``doc_id`` values.

    A table too large to broadcast may still cover a tiny fraction of the corpus. In that case, a
    bitmap of its ids lets the other documents skip the shuffle. False positives in the bitmap do
    not affect the result.
    """
    maybe_broadcast = broadcast_if_small(annotations, MAX_BROADCAST_BYTES)
    if maybe_broadcast is not annotations:
        return docs.join(maybe_broadcast, "doc_id", "left")
    cell = F.pmod(
        F.shiftright(F.xxhash64(F.col("doc_id").cast("bigint")), 6), _BITMAP_CELLS
    )
    bit = F.expr("shiftleft(1L, int(xxhash64(bigint(doc_id)) & 63))")
    cell_col, bits_col = (unique_column_name(docs, name) for name in ("cell", "bits"))
    bitmap = annotations.groupBy(cell.alias(cell_col)).agg(
        F.bit_or(bit).alias(bits_col)
    )
    probed = docs.join(F.broadcast(bitmap), cell == F.col(cell_col), "left")
    in_bitmap = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit) != 0
    joined = probed.where(in_bitmap).join(annotations.hint("merge"), "doc_id", "left")
    return joined.unionByName(probed.where(~in_bitmap), allowMissingColumns=True).drop(
        cell_col, bits_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name.

    The struct is passed through ``explode`` so that a downstream filter cannot cause Spark to
    evaluate it twice.
    """
    temp_col = unique_column_name(docs, "results")
    computed = docs.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = computed.schema[temp_col].dataType.names
    return computed.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized table ``excluded`` on ``doc_id``."""
    join_key = unique_column_name(docs, "unwanted")
    excluded_ids = with_join_hint(excluded.select(F.col("doc_id").alias(join_key)))
    return docs.join(excluded_ids, F.col("doc_id") == F.col(join_key), "left_anti")


def with_group_min(
    rows: DataFrame, keys: Sequence[str], member: Column, min_size: int = 1
) -> DataFrame:
    """Add the columns ``first`` (the group's minimum ``member``) and ``group_size``.

    Groups smaller than ``min_size`` are dropped. Groups are partially aggregated before the
    shuffle, and each aggregate is joined back once per salt present in its group. This spreads
    skewed groups across many tasks without replicating small ones. ``rows`` is scanned twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.hash(member), _NUM_SALTS))
    group_stats = salted.groupBy(*keys).agg(
        F.min(member).alias("first"),
        F.count("*").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
    )
    salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.getbit("_salts", salt) == 1
    )
    salted_stats = group_stats.where(F.col("group_size") >= min_size).select(
        *keys, F.explode_outer(salts).alias("_salt"), "first", "group_size"
    )
    return salted.join(salted_stats.hint("merge"), [*keys, "_salt"]).drop("_salt")
