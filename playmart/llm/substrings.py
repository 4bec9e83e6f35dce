"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences include every residue.
Whatever the offset between two copies of a passage, they align on a cover position within one
period. Hashing short anchors at only those positions, about a quarter of the total, therefore finds
every repeated window. Duplicate anchors are then extended to the full windows around them, which
are compared by hash, so a passage with a million copies costs a million postings and no pairwise
comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    run_sums,
    expand_runs,
)
from playmart.llm.batches import (
    with_arrow_columns,
    document_key,
    sanitize_text,
    unique_column_name,
)
from playmart.llm.postings import Postings, find_duplicate_postings
from playmart.llm.words import Words
from playmart.scratch import ScratchSpace, materialize

# Perfect difference sets by period (Singer, 1938): each difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}
MIN_ANCHOR_LENGTH = 10
BYTES_PER_WORD = 5
ADDED_COLUMNS_SCHEMA = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. All occurrences are removed, including repeats within one
    document, and duplicates are detected on the original input. Adds ``n_words``, ``n_removed``,
    the ``removed`` word index ranges (end exclusive) and the ``kept`` text, which omits each
    removed word and its trailing whitespace. Texts with nothing to remove are unchanged.

    Each row is a separate document, so duplicate rows count as repeats of each other, and null or
    duplicate ids are safe. A null text has no words. Texts shorter than ``window`` words are
    unchanged. Windows are compared by their 64-bit hashes.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    cover = DifferenceCover.for_window(window)
    texts = docs.select(
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )
    estimated_words = (
        docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    ) // BYTES_PER_WORD
    with ScratchSpace(docs.sparkSession) as scratch:
        anchors = scratch.store(
            find_duplicate_postings(texts, cover.anchors, estimated_words, "position")
        )
        candidates = texts.join(anchors.hint("shuffle_hash"), "document")
        windows = materialize(
            find_duplicate_postings(
                candidates, cover.extend, estimated_words, "position"
            )
        )

    key_col = unique_column_name(docs, "document")
    positions_col = unique_column_name(docs, "found")
    joined = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        windows.toDF(key_col, positions_col).hint("shuffle_hash"), key_col, "left"
    )
    return with_arrow_columns(
        joined, cover.cut, ADDED_COLUMNS_SCHEMA, sanitize_text(text_col), positions_col
    ).drop(key_col, positions_col)


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor positions and anchor length for a given window length."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> DifferenceCover:
        """Return the sparsest cover whose anchors are long enough to rarely repeat by chance."""
        max_period = max(1, window - MIN_ANCHOR_LENGTH + 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def anchor(self) -> int:
        """The maximum anchor length that fits a window from any of its first ``period`` words."""
        return self.window - self.period + 1

    def anchors(self, doc_keys: pa.Array, texts: pa.Array) -> Postings:
        """Return anchor postings at the cover positions of texts at least one window long."""
        words = Words(texts)
        residues = np.array(DIFFERENCE_COVERS[self.period])
        n_positions = np.where(
            words.counts >= self.window, words.counts - self.anchor + 1, 0
        )
        n_periods, remainder = np.divmod(n_positions, self.period)
        text_idx, anchor_idx = expand_runs(
            n_periods * len(residues) + np.searchsorted(residues, remainder)
        )
        position = (
            anchor_idx // len(residues) * self.period
            + residues[anchor_idx % len(residues)]
        )
        keys = words.sequence_hashes(words.first[text_idx] + position, self.anchor)
        return keys, doc_keys.to_numpy()[text_idx], position

    def extend(
        self, doc_keys: pa.Array, texts: pa.Array, anchors: pa.Array
    ) -> Postings:
        """Return one posting for each window that contains any of the ``anchors``."""
        words = Words(texts)
        text_idx, position = _flatten_positions(anchors)
        min_start = np.maximum(position - self.period + 1, 0)
        max_start = np.minimum(position, words.counts[text_idx] - self.window)
        base = words.first[text_idx]
        starts = np.flatnonzero(
            _build_range_mask(base + min_start, base + max_start + 1, len(words.starts))
        )
        text_idx = np.searchsorted(words.first, starts, "right") - 1
        keys = words.sequence_hashes(starts, self.window)
        return keys, doc_keys.to_numpy()[text_idx], starts - words.first[text_idx]

    def cut(self, texts: pa.Array, window_starts: pa.Array) -> list:
        """Remove the windows at ``window_starts``; return the ``ADDED_COLUMNS_SCHEMA`` columns."""
        words = Words(texts)
        text_idx, position = _flatten_positions(window_starts)
        is_range_start = (np.diff(position, prepend=0) > self.window) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        text_idx = text_idx[is_range_start]
        start = position[is_range_start]
        end = position[np.roll(is_range_start, -1)] + self.window
        range_offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))

        next_word_start = np.append(words.starts, len(words.data))[
            words.first[text_idx] + end
        ]
        start_byte = words.starts[words.first[text_idx] + start]
        end_byte = np.minimum(next_word_start, words.offsets[text_idx + 1])
        kept_sizes = np.diff(words.offsets) - run_sums(
            end_byte - start_byte, range_offsets
        )
        kept_bytes = words.data[
            ~_build_range_mask(start_byte, end_byte, len(words.data))
        ]
        return [
            words.counts,
            run_sums(end - start, range_offsets),
            to_list_array(
                pa.StructArray.from_arrays([start, end], ["start", "end"]),
                range_offsets,
            ),
            to_binary_array(kept_bytes, sizes_to_offsets(kept_sizes)),
        ]


def _flatten_positions(position_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    positions, offsets = flatten_list_array(position_lists)
    return expand_runs(np.diff(offsets))[0], positions.astype(np.int64)


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size``, true inside any range. Starts and ends must be sorted."""
    starts = np.maximum(starts, np.concatenate(([0], ends[:-1])))
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
