"""Document-level features that separate prose from menus, all caps, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import run_offsets, run_start_mask, run_sums
from playmart.llm.words import Words

BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"",
    "-_",
    "()[]{}",
    "|/\\",
    "<>=+^~`@",
    "#$%&*",
)
N_CLASSES = len(BYTE_CLASSES) + 1
BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
            N_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
SHORT_WORD, LONG_WORD = 3, 20
TEXT_INDEX_BITS = 24


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Most features are ratios. Their square roots are included so that small values carry weight.
    """
    words = Words(texts)
    n_bytes = np.diff(words.offsets)
    n_words = words.counts
    word_text_idx = np.repeat(np.arange(len(texts)), n_words)
    lengths = words.ends - words.starts

    def count_byte_classes(text_idx: np.ndarray, data: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            text_idx * N_CLASSES + BYTE_TO_CLASS[data], None, len(texts) * N_CLASSES
        )
        return counts.reshape(len(texts), N_CLASSES)

    word_counts = np.column_stack(
        (
            count_byte_classes(word_text_idx, words.data[words.ends - 1]),
            run_sums(lengths <= SHORT_WORD, words.first),
            run_sums(lengths >= LONG_WORD, words.first),
            run_sums(~run_start_mask(word_text_idx, words.hashes), words.first),
            *_count_repeated_words(words.hashes, word_text_idx, len(texts)),
        )
    )
    byte_counts = count_byte_classes(
        np.repeat(np.arange(len(texts), dtype=np.int32), n_bytes), words.data
    )
    ratios = np.hstack(
        (
            word_counts / np.maximum(n_words, 1)[:, None],
            byte_counts / np.maximum(n_bytes, 1)[:, None],
        )
    )
    mean_length = run_sums(lengths, words.first) / np.maximum(n_words, 1)
    size_features = np.column_stack(
        (np.log1p(n_words), np.log1p(mean_length), 1 / (1 + n_words))
    )
    return np.hstack((ratios, np.sqrt(ratios), size_features)).astype(np.float32)


def _count_repeated_words(
    hashes: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's repeated words, both in total and for its most frequent word."""
    keys = np.sort(
        text_idx.astype(np.uint64) << (64 - TEXT_INDEX_BITS) | hashes >> TEXT_INDEX_BITS
    )
    offsets = run_offsets(keys)
    run_text_idx = text_idx[offsets[:-1]]
    repeats = np.diff(offsets) - 1
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, run_text_idx, repeats)
    return np.bincount(run_text_idx, repeats, n_texts), max_repeats
