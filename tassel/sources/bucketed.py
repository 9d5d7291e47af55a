"""Read and write Parquet directories bucketed and sorted by ``student_id``.

Tables with matching buckets can be joined and grouped by student without a shuffle, and lookups
of a few students benefit from bucket pruning. Spark only supports bucketing for catalog tables,
so each directory is temporarily registered as an external table. Dropping that table does not
delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tassel.sources import folders
from tassel.sources.sinks import check_safe_to_overwrite

BUCKET_ROWS = 2_000_000
MIN_BUCKETS = 16
MAX_BUCKETS = 100_000
# Maximum number of IDs to collect into an IN filter, which prunes buckets and Parquet pages.
MAX_IN_LIST_IDS = 5_000
_ROWS_PER_PAGE = 20_000


def choose_bucket_count(rows: int) -> int:
    """Return the number of buckets to use for a table with the given row count."""
    return min(max(rows // BUCKET_ROWS, MIN_BUCKETS), MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, buckets: int) -> None:
    """Write one sorted file per non-empty bucket, overwriting any previous attempt."""
    check_safe_to_overwrite(df.sparkSession, path)
    writer = df.repartition(buckets, "student_id").write.bucketBy(buckets, "student_id")
    # The catalog would resolve a relative path against the warehouse directory.
    location = folders.qualify_path(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.sortBy("student_id").saveAsTable(
            table_name, "parquet", "overwrite", path=location
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``. ``path`` may be a glob over several directories."""
    with _temp_table_name(spark) as table_name:
        location = (
            folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY (student_id) SORTED BY (student_id) INTO {buckets} BUCKETS"
            f" LOCATION '{location}'"
        )
        return spark.table(table_name)


def build_id_filter(
    students: DataFrame, table_row_count: int, unique: bool = False
) -> str:
    """Build a SQL predicate matching these students' IDs, or all rows if there are too many.

    The limit is based on the table's estimated page count, since an IN list with more IDs than
    pages is unlikely to prune any. Set ``unique`` if the IDs are already distinct to avoid a
    deduplication shuffle.
    """
    max_ids = min(
        max(table_row_count // _ROWS_PER_PAGE, 4 * MIN_BUCKETS), MAX_IN_LIST_IDS
    )
    ids_df = students.select("student_id").dropna()
    ids = (ids_df if unique else ids_df.distinct()).take(max_ids + 1)
    if not ids or len(ids) > max_ids:
        return "true" if ids else "false"
    return f"student_id IN ({', '.join(f'{student_id}L' for (student_id,) in ids)})"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tassel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
