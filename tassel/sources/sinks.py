"""Writers that overwrite a job's previous output. Table writers return the data read back."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tassel.sources import folders

# Entries that Spark writes to a table or saved model directory: data files, partitions, markers.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*|metadata|stages"
)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as JSON Lines, including null fields.

    Each task writes its own file. Sort order is preserved when the files are read in name order.
    """
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, partitioned by the ``partition_by`` columns."""
    check_safe_to_overwrite(df.sparkSession, path)
    # Dynamic overwrite would leave stale data in partitions for which this run has no rows.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as lines of text."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").text(path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, to avoid deleting unrelated files."""
    names = folders.child_names(spark, path)
    if unexpected := [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected[0]}"
        )
