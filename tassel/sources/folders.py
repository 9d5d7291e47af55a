"""Directory and metadata file utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, fetched from the JVM in bulk; empty if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    # Formatted as "{parent/a,parent/b}". A name may contain a comma, but never a slash.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    parent = children[0].toString().rpartition("/")[0]
    return f",{listing[1:-1]}".split(f",{parent}/")[1:]


def get_content_summary(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the file count and total size in bytes for a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summaries = [
        fs.getContentSummary(status.getPath())
        for status in fs.globStatus(hadoop_path) or []
    ]
    return {
        "files": sum(summary.getFileCount() for summary in summaries),
        "bytes": sum(summary.getLength() for summary in summaries),
    }


def write_document(spark: SparkSession, path: str, content: dict | list) -> None:
    """Write a small payload, such as job metrics, as a single JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode() + b"\n")
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> dict | list:
    """Read a JSON file written by ``write_document``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


@contextmanager
def staged(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a hidden staging directory and publish it as ``parent/name`` on success.

    Publishing is a single rename, so on HDFS and other hierarchical file systems readers never
    see partial output. Output from a failed attempt stays hidden under ``_staging``.
    """
    staging_dir = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    yield staging_dir
    fs, source = _get_fs_and_path(spark, staging_dir)
    _, destination = _get_fs_and_path(spark, f"{parent}/{name}")
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not publish {staging_dir} as {parent}/{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
