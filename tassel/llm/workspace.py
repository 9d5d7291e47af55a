"""Scratch space on the cluster's shared storage for an operator's intermediate tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tassel.runtime import checkpoint_eagerly, new_scratch_path

# Rows can be megabytes each, so the writer must check the row group size from the first row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1000",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager for a scratch directory that is deleted on exit.

    Stored tables survive executor loss and truncate the lineage, so each step's shuffle files are
    released as soon as its table is written. Peak disk usage is that of the largest step.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` as a Parquet table that is readable until the context exits."""
        path = f"{self._folder}/step-{next(self._numbers)}"
        options = {**LARGE_ROW_OPTIONS, "parquet.compression.codec.zstd.level": "1"}
        with _shuffle_cleanup_enabled(self._spark):
            df.write.options(**options).parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so it no longer depends on any workspace or shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return checkpoint_eagerly(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
