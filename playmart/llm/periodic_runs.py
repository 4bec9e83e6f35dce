"""Detect and collapse periodic runs of repeated words, typical of looping generators and spam.

A run with period q corresponds to a maximal pair of positions q words apart, so the pairs that are
long enough relative to their distance give the runs and their exact boundaries. Texts are processed
within their partitions, without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    run_start_mask,
    run_sums,
)
from playmart.llm.batches import with_arrow_columns, sanitize_text
from playmart.llm.maximal_pairs import find_close_maximal_pairs
from playmart.llm.terms import numbered
from playmart.llm.words import Words

ADDED_COLUMNS_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, "
    "n_words long, n_dropped long, collapsed string"
)


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Collapse periodic runs, adding ``runs``, ``n_words``, ``n_dropped`` and ``collapsed`` columns.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least ``min_words`` words and at least ``min_repeats`` times its smallest ``period``. Runs may
    overlap or nest, and are ordered by ``start`` (a zero-based word index), then by period.

    Collapsing drops every word after the first period of any run, along with its leading
    whitespace. A text without runs is unchanged, and a null text becomes empty. Rows are processed
    independently, so duplicates get identical results. Texts are never truncated, and the running
    time is roughly O(n log n).
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    collapse_fn = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    return with_arrow_columns(
        docs, collapse_fn, ADDED_COLUMNS_SCHEMA, sanitize_text(text_col)
    )


def find_runs(words: Words, min_words: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Return the start, length and period of every run, with words indexed across the whole batch."""
    min_ratio = min_repeats - 1
    min_pair_length = min(
        max(min_words - q, min_ratio * q) for q in range(1, max(min_words, 1) + 1)
    )
    symbols, sentinel_positions = _concat_symbols(words)
    pairs = np.fromiter(
        find_close_maximal_pairs(symbols, min_pair_length, min_ratio), (np.int64, 3)
    )
    start, period, pair_length = pairs[pairs[:, 1] + pairs[:, 2] >= min_words].T
    start = start - np.searchsorted(sentinel_positions, start)
    length = pair_length + period
    # Pairs at multiples of the period cover the same span, so deduplicate to the smallest period.
    order = np.lexsort((period, length, start))
    order = order[run_start_mask(start[order], length[order])]
    return start[order], length[order], period[order]


def _concat_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts using disjoint symbol ranges; return the symbols and sentinel positions."""
    codes, vocabulary = numbered(words)
    symbol_offsets = np.arange(len(words.counts)) * (len(vocabulary) + 1)
    symbols = np.insert(
        codes + 1 + np.repeat(symbol_offsets, words.counts),
        words.first[1:],
        symbol_offsets,
    )
    return symbols, words.first[1:] + np.arange(len(symbol_offsets))


def _collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> list:
    words = Words(texts)
    start, length, period = find_runs(words, min_words, min_repeats)
    list_offsets = np.searchsorted(start, words.first)
    relative_start = start - np.repeat(words.first[:-1], np.diff(list_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )

    drop_word_mask = _build_range_mask(
        len(words.starts), start + period, start + length
    )
    drop_starts = words.ends[start + period - 1]
    drop_ends = words.ends[start + length - 1]
    keep_byte_mask = ~_build_range_mask(len(words.data), drop_starts, drop_ends)
    collapsed = to_binary_array(
        words.data[keep_byte_mask],
        sizes_to_offsets(run_sums(keep_byte_mask, words.offsets)),
    )
    return [
        to_list_array(runs, list_offsets),
        words.counts,
        run_sums(drop_word_mask, words.first),
        collapsed,
    ]


def _build_range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
