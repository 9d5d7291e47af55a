"""SentencePiece encoding and decoding for BPE models, without a shuffle.

Token ids and decoded text match the sentencepiece library, which is only used here to read and
validate the model file. Tasks encode with a prefix table; see ``kernels/prefix_table.py``.
"""

from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tassel.llm.frames import select_texts
from tassel.llm.kernels.prefix_table import (
    CONTROL_BYTE,
    INVALID_BYTE,
    SPACE_MARK,
    PrefixTableEncoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    merge,
)

# Encoding this text detects normalization, different whitespace handling and non-BPE models.
_PROBE_TEXT = "  Unbelievably ﬁne  tokenisation:\tＡ ½ 12345 naïve 𠀀\n "


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and token ``ids`` without BOS or EOS tokens.

    Null and empty texts produce no tokens. Out-of-vocabulary characters fall back to UTF-8 bytes.
    Rows are encoded independently, so duplicate rows and null document ids have no effect.
    """
    kernel = partial(encode_texts, model=_broadcast_vocabulary(docs, model_file))
    return select_texts(docs).mapInArrow(kernel, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row, returning ``doc_id``, ``ids`` and the ``decoded`` text.

    A null array is treated as empty. Control ids produce no text, null and out-of-range ids decode
    as the unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    token_ids = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    kernel = partial(decode_ids, model=_broadcast_vocabulary(encoded, model_file))
    return token_ids.mapInArrow(kernel, "doc_id bigint, ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Run ``decode(encode(docs))`` in one pass to show the text a model would be trained on."""
    model = _broadcast_vocabulary(docs, model_file)
    return select_texts(docs).mapInArrow(
        lambda batches: decode_ids(encode_texts(batches, model), model),
        "doc_id bigint, ids array<int>, decoded string",
    )


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load the vocabulary of a BPE model that uses byte fallback and no normalization.

    Raises ``ValueError`` for any other kind of model.
    """
    model = SentencePieceProcessor(model_file=model_file)
    piece_ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    initial_surfaces = []
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id).replace(SPACE_MARK, " ")
        if model.is_byte(token_id):
            byte = bytes.fromhex(piece[3:5])
            byte_ids[byte[0]] = token_id
            surface = initial_surface = byte.replace(CONTROL_BYTE, INVALID_BYTE)
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surface = initial_surface = (
                model.decode([token_id]).encode() or CONTROL_BYTE
            )
        else:
            piece_ids[piece], scores[piece] = token_id, model.get_score(token_id)
            surface = piece.encode()
            initial_surface = piece.removeprefix(" ").encode()
        surfaces.append(surface)
        initial_surfaces.append(initial_surface)

    reachable = {
        piece: token_id
        for piece, token_id in piece_ids.items()
        if merge(piece, scores) == [piece]
    }
    fallback_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
    vocabulary = Vocabulary(
        reachable, scores, fallback_ids, model.unk_id(), surfaces, initial_surfaces
    )
    is_complete = len(fallback_ids) == 256 and set("".join(piece_ids)) <= set(piece_ids)
    if not is_complete or not _matches_reference_encoding(model, vocabulary):
        raise ValueError(
            f"{model_file} is not an unnormalised BPE model with byte fallback"
        )
    return vocabulary


def _matches_reference_encoding(
    model: SentencePieceProcessor, vocabulary: Vocabulary
) -> bool:
    return PrefixTableEncoder(vocabulary)(
        [f" {_PROBE_TEXT}"]
    ).values.tolist() == model.encode(_PROBE_TEXT)


def _broadcast_vocabulary(df: DataFrame, model_file: str) -> Broadcast:
    """Broadcast the vocabulary as a plain tuple. Its size depends only on the model."""
    return df.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(model_file)))
