"""Tests for token files: exact round trips against the tokenizers library, ordering and corruption."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from tassel.llm import queries
from tassel.llm.kernels import rans
from tassel.llm.tables import BPE_TOKENIZER_FILE, tokenizer_file
from tassel.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_texts, table
from tests.support.compare import assert_same_rows


def expected_rows(rows, tokenizer_name=BPE_TOKENIZER_FILE, end_id=0):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids_per_doc = [[*encoding.ids, end_id] for encoding in encodings]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [(BPE_TOKENIZER_FILE, 0), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    spark, tmp_path, name, end_id
):
    rng = random.Random(1)
    snippets = [
        *" \n\t,.~'sa1é  \x85\x1c𠀀中",
        "  ",
        "'ll",
        "<|endoftext|>",
        "~ ~",
        "word",
    ]
    random_texts = [
        "".join(rng.choices(snippets, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 100_000)], start=-50
        )
    )
    rows += [(None, "no id"), (7, "id twice"), rows[20]]
    rng.shuffle(rows)
    manifest = write_token_files(
        table(spark, rows), str(tmp_path), tokenizer_file(name), end_id
    )
    expected = expected_rows(rows, name, end_id)
    assert_same_rows(read_token_files(spark, str(tmp_path)).collect(), expected)
    assert manifest["n_tokens"] == sum(row[2] for row in expected)

    part_files = sorted((tmp_path / "blocks").glob("part-*"))
    offsets = [
        offset
        for path in part_files
        for offset in pq.read_table(path)["start"].to_pylist()
    ]
    assert len(part_files) > 1 and offsets == sorted(offsets)
    resumed_df = read_token_files(spark, str(tmp_path), from_token=expected[-3][1])
    assert_same_rows(resumed_df.collect(), expected[-3:])


def test_sample_data_matches_reference_tokenizer(spark, tiny_dir):
    rows = expected_rows(read_texts(tiny_dir).items())
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert_same_rows(queries.token_file_index(spark, tiny_dir).collect(), expected)


def test_detects_corruption_and_rejects_overwrite(spark, tmp_path):
    docs = table(spark, {1: generate_text(1, 500)})
    tokenizer_path = tokenizer_file(BPE_TOKENIZER_FILE)
    valid_dir = tmp_path / "intact"
    corrupt_dir = tmp_path / "damaged"
    write_token_files(docs, str(valid_dir), tokenizer_path)
    with pytest.raises(AnalysisException):
        write_token_files(docs, str(valid_dir), tokenizer_path)

    # Simulate corruption by flipping one bit in a copy of the files.
    (block,) = pq.read_table(valid_dir / "blocks").to_pylist()
    block["stream"] = bytes([block["stream"][0] ^ 1]) + block["stream"][1:]
    (corrupt_dir / "blocks").mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist([block]), corrupt_dir / "blocks" / "part-0.parquet"
    )
    (corrupt_dir / "manifest.json").write_bytes(
        (valid_dir / "manifest.json").read_bytes()
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(corrupt_dir)).collect()


def test_empty_table(spark, tmp_path):
    write_token_files(
        table(spark, []), str(tmp_path), tokenizer_file(BPE_TOKENIZER_FILE)
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 5000), st.sampled_from([1, 2, 300, 60_000]), st.integers(0, 99))
def test_rans_coder_round_trip(n_symbols, vocab_size, seed):
    symbols = np.random.default_rng(seed).zipf(1.2, n_symbols) % vocab_size
    coder = rans.RansCoder(rans.scaled_frequencies(np.bincount(symbols)))
    assert (coder.decode(*coder.encode(symbols), n_symbols) == symbols).all()


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.1, 300_000) % 50_000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    encoded = rans.RansCoder(rans.scaled_frequencies(counts)).encode(symbols)
    assert sum(map(len, encoded)) < 1.02 * entropy_bytes
