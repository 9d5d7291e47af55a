"""Cache token ids so that each distinct text fragment is tokenized only once per task.

Texts are split at boundaries that no token can span, producing roughly word-sized fragments. Most
fragments repeat, so a block's token ids are assembled from those of its distinct fragments.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tassel.llm.kernels.arrays import Ragged

MAX_REMEMBERED_BYTES = 32 * 2**20


class FragmentCache:
    """Token id cache with no eviction. Once it is full, cache misses are encoded per block."""

    def __init__(self, encode: Callable[[list[str]], Ragged]):
        self._encode = encode
        self._fragments = self._ids = pa.array([], pa.binary())

    def token_ids(self, text: Ragged, split_mask: np.ndarray) -> Ragged:
        """Return each text's 32-bit token ids. ``split_mask`` marks bytes that start a fragment."""
        starts = np.flatnonzero(text.mark_row_starts(split_mask))
        fragments = Ragged(text.values, np.append(starts, len(text.values))).to_binary()
        encoded = fragments.dictionary_encode()
        ids = Ragged.from_binary(
            self._look_up(encoded.dictionary).take(encoded.indices), np.int32
        )
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, text.offsets)])

    def _look_up(self, unique_fragments: pa.Array) -> pa.Array:
        positions = pc.index_in(self._fragments, value_set=unique_fragments)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_fragments)), hit_indices)
        new_fragments = unique_fragments.take(miss_indices)
        strings = (
            new_fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        new_ids = self._encode(strings).to_binary()
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._fragments.nbytes + self._ids.nbytes < MAX_REMEMBERED_BYTES:
            self._fragments = pa.concat_arrays([self._fragments, new_fragments])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        order = np.empty(len(unique_fragments), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(unique_fragments)
        )
        return ids.take(order)
