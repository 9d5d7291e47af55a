"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the output of the previous stage. All but the last preserve the schema
of ``documents``, recomputing ``n_chars`` whenever the text changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.llm import sentence_pieces
from tassel.llm.decontamination import drop_contaminated
from tassel.llm.jaccard_join import drop_near_duplicates
from tassel.llm.line_dedup import drop_repeated_lines
from tassel.llm.quality import keep_quality
from tassel.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    read_documents,
    read_table,
    tokenizer_file,
)
from tassel.llm.workspace import Workspace
from tassel.runtime import new_scratch_path
from tassel.sources.sinks import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return _with_char_count(keep_quality(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty."""
    return _with_char_count(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each connected component at a Jaccard threshold of 0.8."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and a SHA-256 hash of the decoded text."""
    return sentence_pieces.encode_and_decode(
        docs, tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing Parquet after each.

    The final table is kept in the cluster's shared directory; intermediate tables are deleted.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
