"""Static rANS (range asymmetric numeral system) coding, vectorised over interleaved lanes.

Symbol ``i`` of a block is assigned to lane ``i mod lanes``. Each lane keeps a state between
2 ** 31 and 2 ** 63, and renormalises by writing 32-bit words to a shared stream. The final states
form the checkpoint where decoding starts, so a block depends only on the frequency table.
"""

import numpy as np

PRECISION = 20
LANE_SYMBOLS = 512
_STATE_LOWER_BOUND = 1 << 31


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integers that sum to 2 ** PRECISION, with at least 1 per observed symbol."""
    is_observed = counts > 0
    free_slots = (1 << PRECISION) - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(
            f"More than 2 ** {PRECISION} different symbols cannot be coded"
        )
    frequencies = (
        np.floor(counts / max(counts.sum(), 1) * free_slots).astype(np.int64)
        + is_observed
    )
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class RansCoder:
    """Block encoder and decoder that uses a fixed table from ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies
        self._first_slots = np.cumsum(frequencies) - frequencies
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """Encode a non-empty block and return its checkpoint and word stream."""
        n_lanes = -(-len(symbols) // LANE_SYMBOLS)
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.int64)
        frequencies = self._frequencies[symbols]
        first_slots = self._first_slots[symbols]
        emitted = []
        for start in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            state = states[: len(frequency)]
            (renorm_lanes,) = (state >> (63 - PRECISION) >= frequency).nonzero()
            emitted.append(state[renorm_lanes])
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION)
                + remainder
                + first_slots[start : start + n_lanes]
            )
        words = np.concatenate(emitted[::-1]).astype("<u4")
        return states.astype("<i8").tobytes(), words.tobytes()

    def decode(self, checkpoint: bytes, stream: bytes, n_symbols: int) -> np.ndarray:
        """Decode a block of ``n_symbols`` symbols from its checkpoint and word stream."""
        states = np.frombuffer(checkpoint, "<i8").astype(np.int64)
        words = np.frombuffer(stream, "<u4").astype(np.int64)
        symbols, pos = np.empty(n_symbols, np.int32), 0
        for start in range(0, n_symbols, len(states)):
            state = states[: n_symbols - start]
            slot = state & ((1 << PRECISION) - 1)
            symbol = self._symbol_at[slot].astype(np.int64)
            symbols[start : start + len(state)] = symbol
            state >>= PRECISION
            state *= self._frequencies[symbol]
            state += slot - self._first_slots[symbol]
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[pos : pos + len(renorm_lanes)]
            )
            pos += len(renorm_lanes)
        return symbols
