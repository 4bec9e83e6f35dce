"""Batch tokenization with a cache, so that each distinct word is tokenized once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import to_binary_array, to_list_array, to_byte_buffer

ID_LIST_TYPE = pa.list_(pa.int32())
CACHE_BYTES = 24 << 20
TEXT_BYTES_PER_CALL = 2 << 20


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class SegmentCache:
    """A caching tokenizer for texts that can be split into independently tokenized segments.

    ``find_splits`` returns a mask of the bytes that start a segment, and ``encode`` tokenizes
    uncached segments. The cache is cleared when it exceeds ``CACHE_BYTES``.
    """

    def __init__(
        self,
        find_splits: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], pa.Array],
    ) -> None:
        self._find_cuts = find_splits
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        data, offsets = to_byte_buffer(texts)
        split_mask = np.append(self._find_cuts(data), True)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        segments = (
            to_binary_array(data, bounds).view(pa.large_string()).dictionary_encode()
        )
        slots = self._slots(segments.dictionary)[segments.indices.to_numpy()]
        ids = self._ids.take(slots)
        return to_list_array(
            ids.flatten(), ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _slots(self, unique_segments: pa.Array) -> np.ndarray:
        if self._known.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        slots = (
            pc.index_in(unique_segments, self._known).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_segments = unique_segments.take(cache_misses)
        ids = self._encode(new_segments.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_arrays([self._known, new_segments])
        self._ids = pa.concat_arrays([self._ids, ids])
        return slots

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)
