"""Synthetic test texts and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pyarrow.parquet as pq

from tassel.llm.tables import SCHEMAS
from tassel.runtime import create_local_df

_LETTERS = "aeioubdfglmnrstü"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "first",
    "spans",
    "kept",
    "starts",
    "results",
    "unwanted",
    "n_words",
    "id",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\n\n",
    "\t\r\x0b\x0c",
    "one",
    "two words",
    "\x00",
    "naïve 𠀀 Straße x",
    "a" * 5000,
    "ab " * 700,
    "line\n" * 300,
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words; different seeds share no word sequences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_LETTERS, k=rng.randint(3, 11))) for _ in range(n_words)
    ]
    return (
        " ".join(f"{word}." if rng.random() < 0.1 else word for word in words).rstrip(
            "."
        )
        + "."
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows, add_conflicting_cols: bool = True):
    """Build a DataFrame from (doc_id, text) pairs or a dict, optionally with conflicting columns."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    extra_cols = CONFLICTING_COLUMN_NAMES if add_conflicting_cols else ()
    schema = ", ".join(
        ["doc_id bigint", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return create_local_df(spark, [(*row, *extra_cols) for row in rows], schema)


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(rows[0].to_pylist(), rows["text"].to_pylist()))


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_shingles(words: list[str]) -> frozenset:
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def shingle_set(text: str | None) -> frozenset:
    return word_shingles(split_words((text or "").translate(_LOWER)))


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def brute_force_jaccard(texts: dict) -> dict[int, tuple]:
    """Return each document's shingle count, and its component and degree in the similarity graph."""
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2)
        if not set_a.isdisjoint(set_b)
        and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    }


def brute_force_substring_dedup(texts: dict, min_length: int = 100) -> dict[int, tuple]:
    """Return each document's size, removed byte count, removed span count and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result[doc_id] = (
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            remaining,
        )
    return result


def brute_force_contamination(
    texts: dict, benchmark: dict
) -> dict[int, dict[int, float]]:
    """Return each contaminated document's containment scores (0.8 or more) by benchmark item."""

    def normalize_and_split(text):
        normalized = re.sub(
            r"[!-/:-@\[-`{-~]", " ", (text or "").lower().replace("ß", "ss")
        )
        return split_words(normalized)

    item_shingles = {
        item_id: word_shingles(normalize_and_split(text))
        for item_id, text in benchmark.items()
    }
    ngram_sizes = {
        len(shingle) for shingles in item_shingles.values() for shingle in shingles
    }
    scores = defaultdict(dict)
    for doc_id, text in texts.items():
        words = normalize_and_split(text)
        doc_shingles = {
            tuple(words[i : i + n])
            for n in ngram_sizes
            for i in range(len(words) - n + 1)
        }
        for item_id, shingles in item_shingles.items():
            if shingles and 100 * len(shingles & doc_shingles) >= 80 * len(shingles):
                scores[doc_id][item_id] = len(shingles & doc_shingles) / len(shingles)
    return dict(scores)
