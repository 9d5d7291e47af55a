"""Removal of repeated runs of lines, in built-in expressions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.functions.columns import as_columns
from tassel.llm.frames import (
    WORD_PATTERN,
    select_texts_with_id,
    let,
    with_join_hint,
    unique_column_name,
    text_or_empty,
    with_group_min,
    with_struct_fields,
)
from tassel.llm.workspace import Workspace, settled

WINDOW_LINES = 3


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Remove every line of a window of consecutive lines that also occurs earlier.

    Windows overlap, are compared exactly, and are all judged on the input. The first occurrence
    stays, and so do windows without any word and documents shorter than a window. ``text`` is
    replaced, a null by the empty text, and ``n_lines``, ``n_lines_removed`` and ``n_spans``, the
    runs of removed lines, are added. Rows without id stay whole. Among rows with one id, the
    smaller line number is the earlier, and each loses only windows of its own text. Only hashes
    are shuffled to find the repeats.
    """
    marked, starts = _with_repeat_starts(docs, window_lines)
    return with_struct_fields(
        marked, _remove_window_lines(F.col(starts), window_lines)
    ).drop(starts)


def drop_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``dedup_lines`` with the columns of ``docs``; a document that loses all its words goes."""
    marked, starts = _with_repeat_starts(docs, window_lines)
    name = unique_column_name(marked, "cut")
    cut = F.col(name)
    return (
        marked.withColumn(
            name, F.explode(F.array(_remove_window_lines(F.col(starts), window_lines)))
        )
        .where((cut["n_lines_removed"] == 0) | cut["text"].rlike(WORD_PATTERN))
        .withColumn("text", cut["text"])
        .select(*as_columns(docs.columns))
    )


def _with_repeat_starts(docs: DataFrame, window_lines: int) -> tuple[DataFrame, str]:
    """``docs`` with a column of the lines at which a repeated window starts, and its name."""
    name = unique_column_name(docs, "starts")
    text_key = unique_column_name(docs, "text_key")
    place = F.struct("doc_id", "line_no")
    with Workspace(docs.sparkSession, "line-dedup") as space:
        windows = space.store(
            _hash_line_windows(select_texts_with_id(docs), window_lines)
        )
        repeated = with_group_min(windows, ["hash", "check"], place, min_size=2)
        later = repeated.where(place != F.col("first"))
        per_text = later.groupBy("doc_id", F.col("text_key").alias(text_key))
        starts = settled(per_text.agg(F.collect_set("line_no").alias(name)))
    keyed = docs.withColumn(text_key, F.hash(text_or_empty()))
    joined = keyed.join(with_join_hint(starts), ["doc_id", text_key], "left")
    return joined.select(*as_columns(docs.columns), name), name


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """One row per window that has a word, with 128 bits of hash.

    ``text_key`` tells apart different texts that were delivered under one id.
    """

    def hashes(lines: Column) -> Column:
        def of_window(_: Column, line_no: Column) -> Column:
            return let(
                F.array_join(F.slice(lines, line_no + 1, window_lines), "\n"),
                _window_hash128,
            )

        count = F.greatest(F.size(lines) - (window_lines - 1), F.lit(0))
        return F.transform(F.slice(lines, 1, count), of_window)

    windows = F.posexplode_outer(let(F.split("text", "\n"), hashes)).alias(
        "line_no", "window"
    )
    keyed = texts.withColumn("text_key", F.hash("text"))
    exploded = keyed.select("doc_id", "text_key", windows).where(
        F.col("window").isNotNull()
    )
    return exploded.select("doc_id", "text_key", "line_no", "window.*")


def _window_hash128(window: Column) -> Column:
    hashes = [F.xxhash64(F.lit(name), window).alias(name) for name in ("hash", "check")]
    return F.when(window.rlike(WORD_PATTERN), F.struct(*hashes))


def _remove_window_lines(starts: Column, window_lines: int) -> Column:
    """The text without the lines that the windows at ``starts`` cover, and what was taken."""

    def without(lines: Column, covered: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
        span_starts = F.array_except(
            covered, F.transform(covered, lambda line_no: line_no + 1)
        )
        return F.struct(
            F.array_join(F.transform(kept, lambda line_no: lines[line_no]), "\n").alias(
                "text"
            ),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(covered).cast("bigint").alias("n_lines_removed"),
            F.size(span_starts).cast("bigint").alias("n_spans"),
        )

    def of_lines(lines: Column) -> Column:
        known = F.coalesce(starts, F.array().cast("array<int>"))
        fitting = F.filter(known, lambda start: start + window_lines <= F.size(lines))
        windows = F.transform(
            fitting, lambda start: F.sequence(start, start + (window_lines - 1))
        )
        return let(
            F.array_distinct(F.flatten(windows)),
            lambda covered: without(lines, covered),
        )

    return let(F.split(text_or_empty(), "\n"), of_lines)
