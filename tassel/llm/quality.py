"""Line-first quality rules, in built-in expressions only and without a shuffle.

Every line is judged by boilerplate, navigation and punctuation rules. Failing lines are removed,
and a document is rejected if that costs it too much of its text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tassel.llm.frames import (
    WORD_PATTERN,
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?…][\"'”’»)\]]*(?:\s|$)|[。！？؟।]"
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›]| [>»/] "
# Lines that consist of one of these phrases are controls of a web page.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "log out",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "skip to main content",
    "read more",
    "share this",
    "contact us",
    "about us",
)
# Short lines that contain one of these phrases are legal or technical notices.
NOTICE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits that documents and lines have to keep."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # The share of a document's characters that may go with its failing lines.
    max_lost_share: float = 0.4
    max_notice_chars: int = 200
    max_symbol_share: float = 0.1
    # A line is a menu, or is shouting, with a separator or "!!" every so many characters.
    max_chars_per_mark: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add to every row its statistics, its cleaned text and the verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``: of the original text, split at white space.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words within a run of three that occurs more than once in the text.
    - ``base_failed``: too few words, or too many of them repeated.
    - ``clean_text``, ``n_lines_removed``, ``lost_share``: what the line rules left and took.
    - ``kept``: neither ``base_failed`` nor too much lost.

    Null and empty texts have all counts zero and are rejected. Each row is judged alone, so
    repeated rows and missing ids do not matter. Columns of these names are replaced.
    """
    return with_struct_fields(docs, _build_assessment(text_or_empty(), rules))


def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that pass, with the columns of ``docs`` and without their failing lines."""
    name = unique_column_name(docs, "assessment")
    assessed = docs.withColumn(
        name, F.explode(F.array(_build_assessment(text_or_empty(), rules)))
    )
    passed = assessed.where(F.col(name)["kept"])
    return passed.withColumn("text", F.col(name)["clean_text"]).drop(name)


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """The first rule that a line breaks, or null. Blank lines break none."""

    def dense(pattern: str) -> Column:
        least = F.greatest(F.length(line) / rules.max_chars_per_mark, F.lit(2))
        return F.regexp_count(line, F.lit(pattern)) >= least

    is_short = F.length(line) <= rules.max_notice_chars
    notice = is_short & line.rlike(rf"(?i)\b(?:{'|'.join(NOTICE_PHRASES)})\b|©")
    menu_entry = is_short & line.rlike(rf"(?iU)^\W*(?:{'|'.join(MENU_ENTRIES)})\W*$")
    symbols = F.regexp_count(
        line, F.lit(SYMBOL_PATTERN)
    ) > rules.max_symbol_share * F.length(line)
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(notice, "boilerplate")
        .when(menu_entry | dense(MENU_SEPARATOR_PATTERN), "navigation")
        .when(
            ~line.rlike(SENTENCE_END_PATTERN)
            | symbols
            | dense(REPEATED_PUNCTUATION_PATTERN),
            "punctuation",
        )
    )


def repeated_word_count(words: Column) -> Column:
    """How many of ``words`` lie in a run of three that occurs twice or more.

    Sorting hashes narrows the runs down to a few suspects, which are then compared as text.
    """

    def run_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*run_at(start)), _POSITION_BITS) + start

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *run_at(start)).alias("text"), start.alias("start")
        )

    openers = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.transform(openers, hash_and_start)
    suspects = _items_with_duplicate_key(
        hashed, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    starts = _items_with_duplicate_key(
        F.transform(suspects, text_and_start), lambda run: run["text"]
    )["start"]
    covered = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(covered))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. Items must sort by their key first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, index: (key(item) == key(F.get(ordered, index - 1)))
            | (key(item) == key(F.get(ordered, index + 1))),
        )

    return let(F.sort_array(items), with_equal_neighbour)


def _build_assessment(text: Column, rules: QualityRules) -> Column:
    def figures(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        passed = parts["passed"]
        worded = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                worded, lambda it: F.size(it) - F.size(F.array_distinct(it))
            ),
            "n_repeat_words": let(words, repeated_word_count),
            "n_lines_removed": F.size(lines) - F.size(passed),
        }
        kept_share = F.try_divide(
            *[F.length(F.array_join(it, "")) for it in (passed, lines)]
        )
        return F.struct(
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
            F.coalesce(1 - kept_share, F.lit(0.0)).alias("lost_share"),
            F.array_join(passed, "\n").alias("clean_text"),
        )

    def verdict(found: Column) -> Column:
        base_failed = (found["n_words"] < rules.min_words) | (
            100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        )
        kept = ~base_failed & (found["lost_share"] <= rules.max_lost_share)
        return found.withField("base_failed", base_failed).withField("kept", kept)

    lines = F.split(text, "\n")
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
        F.filter(lines, lambda line: first_line_violation(line, rules).isNull()).alias(
            "passed"
        ),
    )
    return let(let(parts, figures), verdict)
