"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from tassel.schema import FEATURES, MEASURE_TYPES, STUDENT_TYPES, to_ddl
from tassel.sources import folders

# Limits the micro-batch size when a stream starts with a large backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
# By default, a stream silently skips an arriving file that is a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"

# Timestamps are UTC, stored as timestamp_ntz so results do not depend on the session time zone.
TABLE_TYPES = {
    "students": STUDENT_TYPES,
    "student_lines": {
        "file_id": "bigint",
        "line_no": "int",
        "school_id": "bigint",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
    "student_changes": {
        "change_id": "bigint",
        "op": "string",
        **STUDENT_TYPES,
        "note": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "score_requests": {
        "request_id": "bigint",
        "school_id": "bigint",
        **{name: MEASURE_TYPES[name] for name in FEATURES},
        "requested_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "forecasts": {
        "forecast_id": "bigint",
        "student_id": "bigint",
        "forecaster": "string",
        "predicted": "string",
        "graduate_chance": "double",
        "made_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "model_terms": {"model_name": "string", "term": "string", "coefficient": "double"},
    "model_nodes": {
        "model_name": "string",
        "tree_no": "int",
        "node_no": "int",
        "feature": "string",
        "threshold": "double",
        "leaf_value": "double",
    },
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema declared for ``table_name``."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``students`` table from ``data_dir``."""
    return read_table(spark, data_dir, "students")


def read_stream_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` with the schema of ``table_name``."""
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name]))
    return reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_BATCH, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)
