"""Vectorized whitespace tokenization and rolling hashes of word sequences."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from playmart.llm.arrays import mix64, to_byte_buffer

LONG_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
HASH_BASE = 0x9E3779B97F4A7C15


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


class Words:
    """The words of ``texts``, split on ASCII whitespace and indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``first[t]``
    up to but excluding ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = to_byte_buffer(texts)
        is_delimiter = np.ones(len(self.data) + 2, bool)
        is_delimiter[1:-1] = is_space(self.data)
        after_delimiter = is_delimiter[:-1].copy()
        before_delimiter = is_delimiter[1:].copy()
        after_delimiter[self.offsets] = before_delimiter[self.offsets] = True
        self.starts = np.flatnonzero(after_delimiter & ~is_delimiter[1:])
        self.ends = np.flatnonzero(before_delimiter & ~is_delimiter[:-1])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_block = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_block + lengths.astype(np.uint64) * np.uint64(HASH_BASE))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def sequence_hashes(
        self, first_word: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of ``n_words`` words from each ``first_word``, in O(1) per hash."""
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(HASH_BASE), out=prefix_sums[1:])
        inverse_powers = self._powers(pow(HASH_BASE, -1, 1 << 64))
        return mix64(
            (prefix_sums[first_word + n_words] - prefix_sums[first_word])
            * inverse_powers[first_word]
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.starts), base, np.uint64))
