"""Queries that run each operator with default settings on a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tassel.llm import chat, sentence_pieces
from tassel.llm.decontamination import flag_contaminated
from tassel.llm.frames import select_texts
from tassel.llm.jaccard_join import jaccard_classes
from tassel.llm.line_dedup import dedup_lines
from tassel.llm.paragraph_dedup import dedup_paragraphs
from tassel.llm.quality import assess_quality
from tassel.llm.suffix_dedup import dedup_substrings
from tassel.llm.tables import (
    BPE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_documents,
    read_table,
    tokenizer_file,
)
from tassel.llm.token_files import read_token_files, write_token_files
from tassel.llm.toxicity import fit_toxicity, score_toxicity
from tassel.runtime import new_scratch_path


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the best-matching item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_documents(spark, data_dir), benchmark)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line filtering results."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines_removed",
        "lost_share",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_documents(spark, data_dir)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicate paragraphs and passages removed."""
    return dedup_paragraphs(read_documents(spark, data_dir)).drop("spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_classes(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return counts and a digest of the kept bytes."""
    return dedup_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return dedup_lines(select_texts(read_documents(spark, data_dir)))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to compressed token files and read back offsets, lengths and checksums."""
    path = new_scratch_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(documents, path, tokenizer_file(BPE_TOKENIZER_FILE), end_id=0)
    tokenized = read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    documents = read_documents(spark, data_dir)
    return sentence_pieces.encode_and_decode(
        documents, tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then hash the turns and loss text parsed from them.

    Each digest covers a whole conversation, so unlike example generation this requires each
    conversation to fit in a single row.
    """

    def collect_ordered(order_col: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
            "value"
        ]

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    examples = chat.expand_replies(turns, keep_unanswered=True)
    parts = examples.groupBy("conv_id", "part").agg(
        chat.parse_turns(F.max_by("text", "example")).alias("turns"),
        F.array_join(collect_ordered("example", chat.loss_text()), "").alias("loss"),
        F.sum(F.length("text")).alias("chars"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.flatten(collect_ordered("part", F.col("turns"))).alias("turns"),
        F.array_join(collect_ordered("part", F.col("loss")), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", format_turn), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for query ``name``; it reads views named after the tables."""
    return (files("tassel.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
