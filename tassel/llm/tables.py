"""Access to the text tables and tokenizer files used by the named queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from tassel.sources import folders
from tassel.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# A file below this size may be a single row group, which only one task can read.
_SMALL_FILE_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning across all cores if it is a single small file."""
    documents = read_table(spark, data_dir, "documents")
    path = table_path(data_dir, "documents")
    if (
        folders.is_file(spark, path)
        and folders.get_content_summary(spark, path)["bytes"] < _SMALL_FILE_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
