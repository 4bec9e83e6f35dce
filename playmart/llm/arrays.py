"""NumPy helpers for hashing and for ragged arrays (variable-length runs in one flat array)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively, so that every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run, given the run sizes."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any of ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal ``keys``."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, including empty runs. Sums of uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size about ``limit``. Oversized elements are not split."""
    if len(sizes):
        for start, stop in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        ):
            yield slice(start, stop)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array that contains no nulls."""
    has_large_offsets = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the runs of ``values`` in an Arrow binary array, without copying."""
    values = np.ascontiguousarray(values)
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column built by ``to_binary_array`` into one flat array of ``dtype``."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate(
        [to_byte_buffer(chunk)[0] for chunk in chunks if len(chunk)]
    ).view(dtype)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert the runs of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and offsets of a list array, treating null lists as empty."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
