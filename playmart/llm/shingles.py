"""Word shingle sets, with the sketches and routing keys used by the similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    run_sums,
    expand_runs,
)
from playmart.llm.count_rtree import MAX_COUNT
from playmart.llm.words import Words

DIMENSION_BITS = 8
DIMENSIONS = 1 << DIMENSION_BITS
GROUP_HEADROOM_FACTOR = 1.5
SKETCH_SCHEMA = "n_shingles long, digest long, counts binary, routes array<long>"
COMPARISON_SCHEMA = "linked boolean, similarity double"


@dataclass(frozen=True)
class Shingling:
    """Builds ``n_words``-word shingle sets, which match at or above the Jaccard ``threshold``."""

    n_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = Words(pc.ascii_lower(texts))
        n_shingles = np.maximum(words.counts - self.n_words + 1, words.counts > 0)
        text_idx, position = expand_runs(n_shingles)
        width = np.minimum(words.counts, self.n_words)[text_idx]
        hashes = words.sequence_hashes(words.first[text_idx] + position, width)
        offsets = sizes_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_distinct = run_start_mask(text_idx, hashes)
        return hashes[is_distinct], sizes_to_offsets(run_sums(is_distinct, offsets))

    def sketch(self, texts: pa.Array) -> list:
        """Return the ``SKETCH_SCHEMA`` columns: set size, hash, count vector and routing keys."""
        hashes, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(sizes)), sizes)
        flat_idx = text_idx * DIMENSIONS + (hashes % np.uint64(DIMENSIONS)).astype(
            np.int64
        )
        counts = np.bincount(flat_idx, minlength=len(sizes) * DIMENSIONS)
        counts = np.minimum(counts, MAX_COUNT).astype(np.uint8)
        return [
            sizes,
            run_sums(hashes, offsets).view(np.int64),
            to_binary_array(counts, np.arange(len(sizes) + 1) * DIMENSIONS),
            self._routes(hashes, offsets),
        ]

    def compare(self, left: pa.Array, right: pa.Array) -> list:
        """Return the ``COMPARISON_SCHEMA`` columns for each pair of texts.

        The threshold check uses integer arithmetic to avoid rounding errors.
        """
        (a, a_offsets), (b, b_offsets) = self.sets(left), self.sets(right)
        intersection = np.zeros(len(left), np.int64)
        for i in range(len(left)):
            a_set = a[a_offsets[i] : a_offsets[i + 1]]
            b_set = b[b_offsets[i] : b_offsets[i + 1]]
            intersection[i] = len(np.intersect1d(a_set, b_set, assume_unique=True))
        union = np.diff(a_offsets) + np.diff(b_offsets) - intersection
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return [is_match, intersection / np.maximum(union, 1)]

    def _routes(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return routing keys. Matching sets always share one, and unrelated sets rarely do.

        Matching sets differ in at most ``d`` tokens, and so in at most ``d`` token groups. When
        groups are ranked consistently, largest first, the top ``d + 1`` of both sets include an
        identical group, whose hash is the key. The number of groups depends on the smaller set, so
        each set also emits keys for the smallest set it could match.
        """
        sizes = np.diff(offsets)
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_bits = self._group_bits(min_match_sizes)
        max_bits = self._group_bits(sizes)
        set_idx, extra_bits = expand_runs(
            np.where(sizes > 0, max_bits - min_bits + 1, 0)
        )
        bits = min_bits[set_idx] + extra_bits

        grouping_idx, token_idx = expand_runs(sizes[set_idx])
        token_hashes = hashes[offsets[set_idx][grouping_idx] + token_idx]
        group_offsets = sizes_to_offsets(1 << bits)
        group_idx = (
            token_hashes >> (64 - bits).astype(np.uint64)[grouping_idx]
        ).astype(np.int64)
        group_sizes = np.bincount(
            group_offsets[grouping_idx] + group_idx, minlength=group_offsets[-1]
        )

        grouping_idx, group_idx = expand_runs(1 << bits)
        keys = run_sums(token_hashes, sizes_to_offsets(group_sizes)) + mix64(
            (1 << bits)[grouping_idx] + group_idx
        )
        # Identical groups share an index, so a stable sort ranks them consistently across sets.
        ranked = np.argsort((grouping_idx << 32) - group_sizes, kind="stable")
        selected = ranked[
            group_idx <= self._most_differences(sizes)[set_idx][grouping_idx]
        ]
        n_keys = np.bincount(set_idx[grouping_idx[selected]], minlength=len(sizes))
        return to_list_array(
            mix64(keys[selected]).view(np.int64), sizes_to_offsets(n_keys)
        )

    def _most_differences(self, sizes: np.ndarray) -> np.ndarray:
        intersection, union = self.threshold.as_integer_ratio()
        return sizes * (union - intersection) // intersection

    def _group_bits(self, sizes: np.ndarray) -> np.ndarray:
        min_groups = GROUP_HEADROOM_FACTOR * (self._most_differences(sizes) + 1)
        return np.ceil(np.log2(min_groups)).astype(np.int64)
