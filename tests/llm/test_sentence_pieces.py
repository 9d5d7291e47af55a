"""Tests for the prefix-table encoder and the decoder against the sentencepiece library."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tassel.llm import queries, sentence_pieces
from tassel.llm.kernels import fragments
from tassel.llm.tables import SENTENCEPIECE_MODEL_FILE, tokenizer_file
from tassel.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, read_texts, table
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_file(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_edge_case_encoding_matches_sentencepiece_with_small_cache(
    spark, library, model_file, monkeypatch
):
    monkeypatch.setattr(fragments, "MAX_REMEMBERED_BYTES", 1000)
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    snippets = [*" ▁\n\r\t-=*.aeé�\x00😀𠀀", "   ", "<s>", "<unk>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prefix}{char * size}b"
            for char in " -="
            for size in range(70)
            for prefix in ("", "a")
        ),
        *("".join(rng.choices(snippets, k=rng.randint(1, 40))) for _ in range(2000)),
        *(
            "".join(rng.choices(pieces, k=20)).replace("▁", separator)
            for separator in [" ", ""] * 1500
        ),
        "\n".join(pieces),
        "x" * 300_000,
        generate_text(1, 500) * 600,
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, texts[5])]
    actual = sentence_pieces.encode_and_decode(table(spark, rows), model_file).collect()
    expected_ids = [library.encode(text or "") for _, text in rows]
    assert_same_rows(
        actual,
        [(row[0], ids, library.decode(ids)) for row, ids in zip(rows, expected_ids)],
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, model_file):
    rng = random.Random(2)
    sample_bytes = b" A\xc3\xa9\xe2\x96\x81\xff\xfe"
    byte_token_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in sample_bytes]
    id_pool = [
        0,
        1,
        2,
        *byte_token_ids,
        *map(library.piece_to_id, ["▁", "▁▁", "▁a", "in"]),
    ]
    rows = list(
        enumerate(rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(3000))
    )
    invalid_rows = [(-1, None), (-2, [None]), (-3, [-1, 99_999])]
    encoded_df = create_local_df(
        spark, rows + invalid_rows, "doc_id bigint, ids array<int>"
    )
    actual = dict(sentence_pieces.decode(encoded_df, model_file).drop("ids").collect())
    sanitized_rows = [(-1, []), (-2, [0]), (-3, [0, 0])]
    assert actual == {
        doc_id: library.decode(ids) for doc_id, ids in rows + sanitized_rows
    }


def test_sample_data_matches_sentencepiece(spark, library, sample_dir):
    def compute_digests(ids):
        parts = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    texts = read_texts(sample_dir)
    expected = [
        (doc_id, *compute_digests(library.encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.sentence_piece_digests(spark, sample_dir).collect(), expected
    )


def test_empty_table(spark, model_file):
    assert sentence_pieces.encode(table(spark, []), model_file).collect() == []
