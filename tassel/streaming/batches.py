"""Shared helpers for starting streaming queries and writing micro-batches idempotently.

On restart, Spark replays an interrupted micro-batch with the same batch ID. Every write is
therefore keyed by batch ID and overwrites the previous attempt.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tassel.runtime import default_settings
from tassel.sources.sinks import write_table

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_CLUSTER_STATE_PARTITIONS = 200


def start_stream(
    rows: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. If unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = rows.writeStream.option("checkpointLocation", f"{output_path}/checkpoint")
    with default_settings(rows.sparkSession, _state_store_defaults(rows.sparkSession)):
        return (
            writer.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )


def deduplicate_stream(rows: DataFrame, key_col: str) -> DataFrame:
    """Emit one row per key in the batch where it first appears, however late duplicates arrive.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas
    partial aggregation combines them before the shuffle. Spark gives each batch one timestamp,
    which is stable on replay, so a key is new while its min and max timestamps are equal.
    """
    first_values = [
        F.first(name).alias(name) for name in rows.columns if name != key_col
    ]
    return (
        rows.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key_col)
        .agg(
            *first_values,
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .drop("_is_new")
    )


def batch_path(table_path: str, batch_id: int) -> str:
    """Return the path of the table partition for one micro-batch."""
    return f"{table_path}/batch={batch_id}"


def merge_into_totals(
    aggregates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    path: str,
    batch_id: int,
) -> DataFrame:
    """Merge a batch's aggregates into the running totals and return the updated totals.

    The totals alternate between two directories. A batch reads one and writes the other, so a
    replay starts from the same state and does not double-count.
    """
    if batch_id > 0:
        reader = aggregates.sparkSession.read.schema(aggregates.schema)
        aggregates = merge_fn(
            aggregates.unionByName(reader.parquet(f"{path}/{(batch_id - 1) % 2}"))
        )
    return write_table(aggregates, f"{path}/{batch_id % 2}")


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings to use unless the session overrides them.

    IDs are never evicted and would outgrow the heap, so state is stored in RocksDB. The number of
    state partitions is fixed at first start, when a cluster may not have all its executors yet.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else _MIN_CLUSTER_STATE_PARTITIONS
    )
    return {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }
