"""Set similarity joins using packed R-trees over count vectors.

Each set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two
sets is at most the sum of their element-wise minima. A bounding box limits that sum for all points
inside it, so one test can prune entire subtrees (based on Zhang, Wu, Wang and Xing, 2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import run_offsets, expand_runs

FANOUT = 8
PAIRS_PER_STEP = 256
MAX_COUNT = 255

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TreeLevel:
    """One level of a forest of R-trees. At the leaf level, each bounding box is a single point.

    Counts are capped at ``MAX_COUNT``; ``uncounted`` is the maximum number of tokens that any set
    in the box lost to the cap.
    """

    tree: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    uncounted: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    least_label: np.ndarray
    most_label: np.ndarray
    children: np.ndarray | None = None

    def parents(self) -> TreeLevel:
        """Build the parent level, with one box per ``FANOUT`` consecutive nodes of each tree."""
        _, position = expand_runs(np.diff(run_offsets(self.tree)))
        first_child = np.flatnonzero(position % FANOUT == 0)
        reduce_min = np.minimum.reduceat
        reduce_max = np.maximum.reduceat
        return TreeLevel(
            self.tree[first_child],
            reduce_min(self.lower, first_child),
            reduce_max(self.upper, first_child),
            reduce_max(self.uncounted, first_child),
            reduce_min(self.least_size, first_child),
            reduce_max(self.most_size, first_child),
            reduce_min(self.least_label, first_child),
            reduce_max(self.most_label, first_child),
            np.append(first_child, len(self.tree)),
        )

    def best_jaccard(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an upper bound on the Jaccard similarity between sets in boxes ``a`` and ``b``."""
        overlap = np.minimum(self.upper[a], self.upper[b]).sum(axis=1, dtype=np.uint32)
        overlap = overlap + np.minimum(self.uncounted[a], self.uncounted[b])
        if self.children is not None:
            max_lower = np.maximum(self.lower[a], self.lower[b])
            min_distance = (
                max_lower
                - np.minimum(max_lower, np.minimum(self.upper[a], self.upper[b]))
            ).sum(axis=1)
            overlap = np.minimum(
                overlap, (self.most_size[a] + self.most_size[b] - min_distance) / 2
            )
            overlap = np.minimum(
                overlap, np.minimum(self.most_size[a], self.most_size[b])
            )
        return overlap / np.maximum(
            self.least_size[a] + self.least_size[b] - overlap, 1
        )


class CountForest:
    """One R-tree per tree id, bulk-loaded bottom-up from points sorted by tree id and size.

    ``tree_ids`` must be contiguous from 0. Points with equal ``labels`` are never paired.
    """

    def __init__(
        self,
        tree_ids: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        uncounted = sizes - counts.sum(axis=1, dtype=np.int64)
        self.levels = [
            TreeLevel(tree_ids, counts, counts, uncounted, sizes, sizes, labels, labels)
        ]
        while len(self.levels[-1].tree) > tree_ids[-1] + 1:
            self.levels.append(self.levels[-1].parents())

    def join(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> Iterator[Pairs]:
        """Yield batches of point pairs whose upper bound reaches ``threshold``, with that bound.

        Tree ``left[i]`` is joined with tree ``right[i]``, where ``left[i] <= right[i]``.
        """
        return self._descend(len(self.levels) - 1, left, right, threshold - 1e-9)

    def _descend(
        self, level_idx: int, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> Iterator[Pairs]:
        level = self.levels[level_idx]
        labels_differ = (level.least_label[a] != level.most_label[b]) | (
            level.most_label[a] != level.least_label[b]
        )
        passes_size_filter = np.minimum(
            level.most_size[a], level.most_size[b]
        ) >= threshold * np.maximum(level.least_size[a], level.least_size[b])
        a, b = (
            a[labels_differ & passes_size_filter],
            b[labels_differ & passes_size_filter],
        )
        bound = level.best_jaccard(a, b)
        a, b, bound = (values[bound >= threshold] for values in (a, b, bound))
        if level.children is None:
            yield a, b, bound
            return
        n_children = np.diff(level.children)
        for start in range(0, len(a), PAIRS_PER_STEP):
            batch_a = a[start : start + PAIRS_PER_STEP]
            batch_b = b[start : start + PAIRS_PER_STEP]
            pair_idx, child_pair_idx = expand_runs(
                n_children[batch_a] * n_children[batch_b]
            )
            offset_a, offset_b = np.divmod(
                child_pair_idx, n_children[batch_b][pair_idx]
            )
            child_a = level.children[batch_a][pair_idx] + offset_a
            child_b = level.children[batch_b][pair_idx] + offset_b
            is_ordered = child_a <= child_b
            yield from self._descend(
                level_idx - 1, child_a[is_ordered], child_b[is_ordered], threshold
            )
