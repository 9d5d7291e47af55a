"""Linear-time SentencePiece BPE encoding using a table of the last token of each prefix.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible,
meaning that applying BPE to their concatenation returns the same two pieces. Of all pieces ending
at a position, exactly one is therefore compatible with the last token of the preceding prefix.
"""

from array import array
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tassel.llm.kernels.arrays import Batches, Ragged, blocks
from tassel.llm.kernels.fragments import FragmentCache

SPACE_MARK = "▁"
# Sentinel bytes that never occur in UTF-8. The first represents a control piece during decoding,
# and the second represents any byte that can never be valid.
CONTROL_BYTE, INVALID_BYTE = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = {0xDC00 + byte: "\ufffd" for byte in range(0x80, 0xFF)} | {
    0xDCFF: None
}
_PAIR_CACHE_SIZE = 2**18


class Vocabulary(NamedTuple):
    """A SentencePiece vocabulary with the whitespace marker replaced by plain spaces."""

    # ID and score of each piece that BPE merging can produce.
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    # Decoded bytes of each piece, indexed by ID: mid-text and at the start of a text.
    surfaces: list[bytes]
    opening_surfaces: list[bytes]


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Apply BPE merges until none remain, taking the highest score first and leftmost on ties."""
    symbols = list(text)
    while candidates := [
        (-scores[merged], index)
        for index, merged in enumerate(map(str.__add__, symbols, symbols[1:]))
        if merged in scores
    ]:
        index = min(candidates)[1]
        symbols[index] += symbols.pop(index + 1)
    return symbols


class PrefixTableEncoder:
    """BPE encoder that matches all pieces with Aho-Corasick and keeps one per end position."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: merge(left + right, vocabulary.scores) == [left, right]
        )

    def __call__(self, texts: list[str]) -> Ragged:
        iter_matches = self._automaton.iter
        is_compatible = self._compatible
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        ids, offsets = array("i"), [0]
        for text in texts:
            # last_piece[i] is the last token of the prefix ending at character i. It stays None
            # for out-of-vocabulary characters and in the extra slot for the empty prefix.
            last_piece = [None] * (len(text) + 1)
            for end, piece in iter_matches(text):
                if last_piece[end] is None:
                    prev_piece = last_piece[end - len(piece)]
                    if prev_piece is None or is_compatible(prev_piece, piece):
                        last_piece[end] = piece
            reversed_ids, end = [], len(text) - 1
            while end >= 0:
                if piece := last_piece[end]:
                    reversed_ids.append(piece_ids[piece])
                    end -= len(piece)
                else:
                    reversed_ids.extend(
                        byte_ids[byte] for byte in text[end].encode()[::-1]
                    )
                    end -= 1
            ids.fromlist(reversed_ids[::-1])
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets))


def encode_texts(batches: Batches, model: Broadcast) -> Batches:
    """Tokenise the ``text`` column and replace it with an ``ids`` column."""
    vocabulary = Vocabulary(*model.value)
    cache = FragmentCache(PrefixTableEncoder(vocabulary))
    # Splitting at a character boundary is safe if no piece contains the byte pair that spans it.
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for left, right in {
        pair for piece in vocabulary.scores for pair in pairwise(piece.encode())
    }:
        can_split[left, right] = False

    for block in blocks(batches, "text"):
        plain = pc.replace_substring(block["text"].cast(pa.string()), SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(plain, ""), "", pc.binary_join_element_wise("", plain, " ")
        )
        text = Ragged.from_binary(prefixed)
        byte_pairs = np.roll(text.values, 1).astype(np.uint16) << 8 | text.values
        ids = cache.token_ids(text, can_split.ravel()[byte_pairs])
        yield block.drop_columns("text").append_column("ids", ids.to_list())


def decode_ids(batches: Batches, model: Broadcast) -> Batches:
    """Decode the ``ids`` column and append the text as a ``decoded`` column."""
    vocabulary = Vocabulary(*model.value)
    vocab_size = len(vocabulary.surfaces)
    surfaces = pa.array(vocabulary.surfaces + vocabulary.opening_surfaces, pa.binary())
    is_visible = np.array([surface != CONTROL_BYTE for surface in vocabulary.surfaces])
    for block in blocks(batches, "ids"):
        rows = Ragged.from_list(block["ids"], missing=vocabulary.unknown_id)
        in_vocab = (rows.values >= 0) & (rows.values < vocab_size)
        ids = np.where(in_vocab, rows.values, vocabulary.unknown_id)
        visible = rows.like(np.arange(len(ids))).where(is_visible[ids])
        ids[visible.values[visible.offsets[:-1][visible.sizes > 0]]] += vocab_size
        pieces = Ragged.from_binary(surfaces.take(ids))
        texts = Ragged(pieces.values, pieces.offsets[rows.offsets])
        yield block.append_column("decoded", _decode_utf8(texts))


def _decode_utf8(texts: Ragged) -> pa.Array:
    try:
        return texts.to_binary().cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.tobytes().decode(errors="surrogateescape") for text in texts)
        return pa.array(
            [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
            pa.string(),
        )
