"""Vectorized word tokenization and hashing in NumPy, without allocating a string per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    flatten_bytes,
    unpack_integers,
    lengths_to_offsets,
    parent_indices,
    ranges,
)

# Lookup tables indexed by byte value: True if the byte is part of a word.
NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
# Up to this width, summing each window directly is faster than using prefix sums.
_SHORT_RUN = 6


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> WordSpans:
        data, text_offsets = flatten_bytes(texts)
        in_word = word_bytes[data]
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) // 8
        word_indices = parent_indices(block_counts)
        block_indices = ranges(0, block_counts)
        starts = self.starts[word_indices] + 8 * block_indices
        remaining = self.ends[word_indices] - starts
        values = unpack_integers(self.data, starts, np.minimum(remaining, 8))
        salted = values + remaining.view(np.uint64) * np.uint64(_GOLDEN)
        return np.add.reduceat(mix64(salted), lengths_to_offsets(block_counts)[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ values >> 30
    values *= np.uint64(_MIX_1)
    values ^= values >> 27
    values *= np.uint64(_MIX_2)
    values ^= values >> 31
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in linear time regardless of ``width``."""
    count = max(0, len(hashes) - width + 1)
    if 0 < width <= _SHORT_RUN:
        sums = hashes[width - 1 :].copy()
        for offset in reversed(range(width - 1)):
            sums *= np.uint64(_GOLDEN)
            sums += hashes[offset : offset + count]
        return mix64(sums)
    powers = np.full(len(hashes), _GOLDEN, np.uint64).cumprod()
    inverses = np.full(count, pow(_GOLDEN, -1, 2**64), np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return mix64((sums[width:] - sums[:count]) * inverses)
