"""Term extraction and counting. A term is a word, a word stem or a matched regex pattern."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tassel.llm.kernels.arrays import Batches, Ragged, blocks
from tassel.llm.kernels.words import fold_case_and_punctuation

# A stem is a word prefix of this length followed by "*".
STEM_LETTERS = 5
# Longer words contribute only their stem, which bounds the vocabulary size.
MAX_WORD_LETTERS = 64
# Sentinel term that counts every text. It cannot collide with a real word.
ALL_TEXTS_TERM = ""
COUNT_SCHEMA = "term string, toxic double, total bigint"


def count_terms(batches: Batches) -> Batches:
    """Pre-aggregate the ``toxicity`` sum and document frequency of each term per block.

    Each block's output is sorted by term length and toxicity, because adjacent similar rows
    compress better in the shuffle for the final aggregation.
    """
    for block in blocks(batches, "text"):
        sets, terms = _term_sets(block["text"])
        toxicity = np.asarray(block["toxicity"]).astype(float)
        toxicity_sums = np.bincount(
            sets.values, np.repeat(toxicity, sets.sizes), len(terms)
        )
        counts = pa.record_batch(
            {
                "term": pa.concat_arrays([terms, pa.array([ALL_TEXTS_TERM])]),
                "toxic": np.append(toxicity_sums, toxicity.sum()),
                "total": np.append(
                    np.bincount(sets.values, minlength=len(terms)), len(block)
                ),
            }
        )
        yield counts.take(
            np.lexsort([counts["toxic"], pc.binary_length(counts["term"])])
        )


def passing_terms(batches: Batches, test: Callable[..., np.ndarray]) -> Batches:
    """Filter term counts with the predicate ``test(toxic, total)``."""
    for batch in batches:
        yield batch.filter(test(batch["toxic"].to_numpy(), batch["total"].to_numpy()))


def number_terms(
    batches: Batches, vocabulary: Broadcast, patterns: list[str], kept: list[str]
) -> Batches:
    """Map each text to term IDs, indexing ``vocabulary`` first and then ``patterns``."""
    terms = pa.array(vocabulary.value, pa.string())
    for block in blocks(batches, "text"):
        matches = np.zeros((len(block), len(patterns)), bool)
        for index, pattern in enumerate(patterns):
            matches[:, index] = pc.match_substring_regex(block["text"], pattern)
        pattern_ids = (matches.nonzero()[1] + len(terms)).astype(np.int32)
        yield pa.record_batch(
            {
                **{name: block[name] for name in kept},
                "words": _term_sets(block["text"], terms)[0].to_list(),
                "patterns": Ragged.of_sizes(pattern_ids, matches.sum(axis=1)).to_list(),
            }
        )


def _term_sets(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[Ragged, pa.Array]:
    """Return each text's distinct term IDs, and ``terms``, which defaults to all observed terms."""
    words = pc.ascii_split_whitespace(
        fold_case_and_punctuation(texts).to_binary().cast(pa.string())
    )
    encoded = words.flatten().dictionary_encode()
    lengths = pc.utf8_length(encoded.dictionary)
    stems = pc.utf8_replace_slice(encoded.dictionary, STEM_LETTERS, 2**31 - 1, "*")
    is_word = pc.and_(pc.greater(lengths, 0), pc.less_equal(lengths, MAX_WORD_LETTERS))
    forms = [
        pc.if_else(is_word, encoded.dictionary, None),
        pc.if_else(pc.greater_equal(lengths, STEM_LETTERS), stems, None),
    ]
    if terms is None:
        terms = pc.unique(pa.concat_arrays(forms)).drop_null()
    term_ids = (
        pc.index_in(pa.concat_arrays(forms), value_set=terms).fill_null(-1).to_numpy()
    )
    word_stem_ids = term_ids.reshape(2, -1).T[encoded.indices.to_numpy()]
    ids_per_text = Ragged.of_sizes(
        word_stem_ids.ravel(), 2 * words.value_lengths().to_numpy()
    )
    return ids_per_text.where(ids_per_text.values >= 0).distinct(), terms
