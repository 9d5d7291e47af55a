"""Find which of each row's hashes occur more than once in a table, and how often.

A corpus has about as many shingles as words, and most occur only once, so hashes are shuffled in
packed form. The first shuffle sums counts that were pre-aggregated in each task. The second sends
the hashes with their row ids to be looked up in those totals. The totals also identify buckets
skewed by a frequent hash, which the second shuffle salts across as many tasks as needed. The lookup
results are shuffled back in packed form as well.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import with_join_hint, total_text_bytes
from tassel.llm.kernels import postings
from tassel.llm.workspace import Workspace

BUCKET_HASHES = 2**20
_BUCKETS_PER_PARTITION = 4


def find_repeats(
    rows: DataFrame,
    hashes_of: postings.HashFunction,
    expected_hashes: int,
    workspace: Workspace,
) -> DataFrame:
    """Materialize ``id``, ``repeats`` and ``bucket_bits`` for rows that have a repeated hash.

    ``rows`` must have two columns: a non-null id and the input to ``hashes_of``. Decode the counts
    with ``postings.corpus_counts``. ``expected_hashes`` is only used to size the buckets.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_row_buckets = max(expected_hashes // BUCKET_HASHES, n_partitions)
    n_hash_buckets = max(n_row_buckets, _BUCKETS_PER_PARTITION * n_partitions)
    kernel_kwargs = {
        "hashes_of": hashes_of,
        "bucket_bits": min(n_hash_buckets.bit_length(), 31),
    }
    rows = rows.toDF("id", "content")

    totals = workspace.store(
        rows.mapInArrow(
            partial(postings.tally, **kernel_kwargs), postings.PACKET_SCHEMA
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(postings.add_up, postings.TOTAL_SCHEMA)
        .withColumn("salts", F.ceil(F.col("postings") / (2 * BUCKET_HASHES)))
    )
    skewed_buckets = with_join_hint(
        totals.where(F.col("salts") > 1).select("bucket", "salts")
    )
    # Use one salt for all of a task's packets, so that a retry routes every posting the same way.
    salted_postings = (
        rows.mapInArrow(partial(postings.post, **kernel_kwargs), postings.PACKET_SCHEMA)
        .withColumn("task", F.spark_partition_id())
        .join(skewed_buckets, "bucket", "left")
        .withColumn("salt", F.coalesce(F.col("task") % F.col("salts"), F.lit(0)))
    )
    salted_totals = totals.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    packet_cols = ["bucket", "salt", "keys", "values"]
    return workspace.store(
        salted_totals.select(*packet_cols, F.lit(True).alias("is_total"))
        .union(salted_postings.select(*packet_cols, F.lit(False)))
        .repartition("bucket", "salt")
        .sortWithinPartitions("bucket", F.desc("is_total"))
        .mapInArrow(
            partial(postings.reply, row_buckets=n_row_buckets), postings.PACKET_SCHEMA
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(postings.deliver, postings.REPLY_SCHEMA)
        .withColumn("bucket_bits", F.lit(kernel_kwargs["bucket_bits"]))
    )


def with_repeats(
    texts: DataFrame,
    hashes_of: postings.HashFunction,
    bytes_per_hash: int,
    workspace: Workspace,
) -> DataFrame:
    """Left-join the output of ``find_repeats`` onto rows of ``doc_id`` and ``text``."""
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    repeats = find_repeats(
        texts_with_id, hashes_of, total_text_bytes(texts) // bytes_per_hash, workspace
    )
    return texts.join(
        repeats.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id", "left"
    )
