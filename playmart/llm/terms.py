"""Vectorized search term extraction and dictionary encoding of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import to_binary_array, sizes_to_offsets, to_byte_buffer
from playmart.llm.words import Words, is_space

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(n if n > 0x7F or chr(n).isalnum() else 0x20 for n in range(256)).lower(),
    np.uint8,
)


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z.

    Byte offsets match those of the original texts.
    """
    data, offsets = to_byte_buffer(texts)
    return Words(to_binary_array(BYTE_NORMALIZATION_TABLE[data], offsets))


def spellings(words: Words) -> pa.Array:
    """Return the bytes of each word."""
    return to_binary_array(
        words.data[~is_space(words.data)], sizes_to_offsets(words.ends - words.starts)
    )


def numbered(words: Words) -> tuple[np.ndarray, pa.Array]:
    """Return each word's vocabulary index and the vocabulary, comparing bytes rather than hashes."""
    encoded = spellings(words).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
