"""Tokenisation, token counting, compression and decompression of consecutive document blocks."""

import json
import zlib
from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from tokenizers import Tokenizer

from tassel.llm.kernels.arrays import Batches, Ragged, blocks
from tassel.llm.kernels.fragments import FragmentCache
from tassel.llm.kernels.rans import RansCoder

_INDEX_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, start bigint"
)
PLAIN_SCHEMA = f"{_INDEX_SCHEMA}, ids binary"
CODED_SCHEMA = f"{_INDEX_SCHEMA}, checkpoint binary, stream binary, coded_crc32 bigint, ids_crc32 bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Texts are always split between "~" and a space, so no fragment can contain this string.
_SEPARATOR = "~ ~"
_BOUNDARY_CHARS = set(" ,.\n~")
_FRAGMENTS_PER_CALL = 256


def tokenise(
    batches: Batches, definition: Broadcast, end_id: int, id_type: str
) -> Batches:
    """Tokenise texts into one row per block; ``start`` is its token offset within the partition."""
    encode = _build_encoder(definition.value)
    start = 0
    for block in blocks(batches, "text"):
        doc_tokens = encode(block["text"])
        ids = np.insert(
            doc_tokens.values.astype(id_type), doc_tokens.offsets[1:], end_id
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": [doc_tokens.sizes + 1],
                "n_tokens": [len(ids)],
                "start": [start],
                "ids": [ids.tobytes()],
            }
        )
        start += len(ids)


def count_ids(batches: Batches, id_limit: int, id_type: str) -> Batches:
    """Count the occurrences of each token ID in the partition."""
    counts = np.zeros(id_limit, np.int64)
    for batch in batches:
        for ids in Ragged.from_binary(batch["ids"], id_type):
            counts += np.bincount(ids, minlength=id_limit)
    (observed_ids,) = counts.nonzero()
    yield pa.record_batch({"id": observed_ids, "count": counts[observed_ids]})


def compress(batches: Batches, frequencies: Broadcast, id_type: str) -> Batches:
    """Replace each block's token IDs with their rANS encoding and CRC32 checksums."""
    coder = RansCoder(frequencies.value)
    for batch in batches:
        for row, ids in enumerate(Ragged.from_binary(batch["ids"], id_type)):
            checkpoint, stream = coder.encode(ids)
            metadata = batch[row : row + 1].drop_columns("ids")
            yield pa.record_batch(
                {
                    **dict(zip(metadata.column_names, metadata.columns)),
                    "checkpoint": [checkpoint],
                    "stream": [stream],
                    "coded_crc32": [zlib.crc32(checkpoint + stream)],
                    "ids_crc32": [zlib.crc32(ids.astype("<u4"))],
                }
            )


def decompress(batches: Batches, frequencies: Broadcast) -> Batches:
    """Decode blocks into one row per document, raising ``ValueError`` if either checksum fails."""
    coder = RansCoder(frequencies.value)
    for block in chain.from_iterable(
        batch.to_pylist() for batch in blocks(batches, "stream")
    ):
        corruption_error = ValueError(
            f"The block that starts at token {block['start']} is damaged"
        )
        checksum_matches = (
            zlib.crc32(block["checkpoint"] + block["stream"]) == block["coded_crc32"]
        )
        if not checksum_matches or sum(block["lengths"]) != block["n_tokens"]:
            raise corruption_error
        ids = coder.decode(
            block["checkpoint"], block["stream"], block["n_tokens"]
        ).astype("<u4")
        if zlib.crc32(ids) != block["ids_crc32"]:
            raise corruption_error
        doc_tokens = Ragged.of_sizes(ids, block["lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + doc_tokens.offsets[:-1],
                "n_tokens": doc_tokens.sizes,
                "ids": doc_tokens.to_binary(),
            }
        )


def _build_encoder(definition: str) -> Callable[[pa.Array], Ragged]:
    """Build an encoder that matches the tokenizer's output, caching fragments where it is safe."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: list[str]) -> Ragged:
        rows = [
            np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                np.int32,
            )
            for text in texts
        ]
        return Ragged.of_sizes(
            np.concatenate([np.empty(0, np.int32), *rows]), [*map(len, rows)]
        )

    if not _uses_byte_level_split(json.loads(definition)):
        return lambda texts: encode_texts(texts.to_pylist())

    tokenizer.add_special_tokens([_SEPARATOR])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode_fragments(fragments: list[str]) -> Ragged:
        joined = [
            _SEPARATOR.join([*chunk, ""])
            for chunk in batched(fragments, _FRAGMENTS_PER_CALL)
        ]
        ids = encode_texts(joined).values
        fragment_tokens = Ragged(
            ids, np.append(0, np.flatnonzero(ids == separator_id) + 1)
        )
        return fragment_tokens.where(ids != separator_id)

    cache = FragmentCache(encode_fragments)

    def encode(texts: pa.Array) -> Ragged:
        text = Ragged.from_binary(texts)
        return cache.token_ids(text, _find_word_ends(text.values))

    return encode


def _uses_byte_level_split(config: dict) -> bool:
    """Return whether the tokenizer applies the ByteLevel split regex to unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_plain_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _BOUNDARY_CHARS & {*token["content"]}
        for token in config["added_tokens"]
    )
    preserves_text = not config["normalizer"] and not pre_tokenizer.get(
        "add_prefix_space"
    )
    return (
        is_byte_level
        and has_plain_tokens
        and preserves_text
        and not config["model"].get("dropout")
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the ByteLevel regex splits in any context.

    These are spaces after a visible one- or two-byte character, and commas, full stops or
    newlines after an ASCII letter.
    """
    prev_byte = np.roll(data, 1)
    lead = np.roll(data, 2)
    after_visible = ((prev_byte > ord(" ")) & (prev_byte < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_delimiter = (data == ord(",")) | (data == ord(".")) | (data == ord("\n"))
    return (after_visible & (data == ord(" "))) | (after_letter & is_delimiter)
