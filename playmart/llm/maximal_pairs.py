"""Find maximal pairs within a bounded distance by bottom-up traversal of the LCP-interval tree.

Two positions form a maximal pair of length d if the same d symbols start at both and the match
cannot be extended left or right. Suffixes from different children of an interval of depth d differ
after d symbols, so it is enough to pair those whose left symbols differ (Abouelhoda, Kurtz and
Ohlebusch, 2004; for bounded gaps, Brodal et al., 1999).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

from playmart.llm.arrays import run_start_mask

# Rebuild the cells once their width exceeds this multiple of the maximum search distance.
CELL_SLACK = 8


class LeftContextLists:
    """The suffix positions of one LCP interval, in sorted lists keyed by left symbol.

    The lists are bucketed into cells of the text that are at least as wide as the search distance.
    Overlapping occurrences of a string have few distinct left symbols, so a lookup scans only a few
    lists, regardless of how many the interval has in total.
    """

    __slots__ = ("members", "width", "cells")

    def __init__(self, position: int, left_symbol: int) -> None:
        self.members = [(position, left_symbol)]
        self.width = 0

    def absorb(
        self, other: LeftContextLists, max_distance: int
    ) -> list[tuple[int, int]]:
        """Merge a sibling interval into this one and return (start, distance) for pairs across the two.

        For every other left symbol, a position is paired with its nearest neighbour on each side,
        up to ``max_distance`` away.
        """
        if not max_distance <= self.width <= CELL_SLACK * max_distance:
            self.width, self.cells = max_distance, {}
            self._file(self.members)
        pairs = []
        for position, left_symbol in other.members:
            for cell in range(
                (position - max_distance) // self.width,
                (position + max_distance) // self.width + 1,
            ):
                for symbol, positions in self.cells.get(cell, {}).items():
                    if symbol != left_symbol:
                        insert_idx = bisect_left(positions, position)
                        for neighbour in positions[
                            max(insert_idx - 1, 0) : insert_idx + 1
                        ]:
                            if abs(neighbour - position) <= max_distance:
                                pairs.append(
                                    (
                                        min(position, neighbour),
                                        abs(neighbour - position),
                                    )
                                )
        self._file(other.members)
        self.members += other.members
        return pairs

    def _file(self, members: list[tuple[int, int]]) -> None:
        for position, left_symbol in members:
            insort(
                self.cells.setdefault(position // self.width, {}).setdefault(
                    left_symbol, []
                ),
                position,
            )


def find_close_maximal_pairs(
    symbols: np.ndarray, min_length: int, min_ratio: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, length) for maximal pairs with ``length >= min_ratio * distance``.

    Pairs shorter than ``min_length`` are skipped. Among pairs that cover the same span, the one with
    the smallest distance is always included. The last symbol must be a unique sentinel.
    """
    suffix_array = build_suffix_array(symbols)
    suffix_array, depths = _prune_distant_leaves(
        suffix_array, build_lcp_array(symbols, suffix_array, min_length), min_ratio
    )
    open_intervals: list[tuple[int, LeftContextLists]] = []
    for position, left_symbol, next_depth in zip(
        *map(memoryview, (suffix_array, symbols[suffix_array - 1], depths))
    ):
        child = LeftContextLists(position, left_symbol)
        while open_intervals and open_intervals[-1][0] >= next_depth:
            depth, sibling = open_intervals.pop()
            if len(sibling.members) > len(child.members):
                child, sibling = sibling, child
            for start, distance in child.absorb(sibling, depth // min_ratio):
                yield start, distance, depth
        if next_depth >= min_ratio:
            open_intervals.append((next_depth, child))


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, skipping suffixes whose rank is already final."""
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    active_indices = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(active_indices):
        key_order = np.argsort(keys)
        suffix_array[active_indices] = positions = suffix_array[active_indices][
            key_order
        ]
        is_group_start = run_start_mask(keys[key_order])
        rank[positions] = np.maximum.accumulate(
            np.where(is_group_start, active_indices, 0)
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active_indices = active_indices[is_tied]
        positions = positions[is_tied]
        keys = rank[positions] * len(symbols) + rank[positions + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the next, or 0 if below ``min_length``.

    Suffixes are visited in text order, where the LCP drops by at most one per step (Kasai, 2001).
    """
    indices = np.arange(len(suffix_array) - 1)
    for offset in range(min_length):
        indices = indices[
            symbols[suffix_array[indices] + offset]
            == symbols[suffix_array[indices + 1] + offset]
        ]
    indices = indices[np.argsort(suffix_array[indices])]
    lcp = np.zeros(len(suffix_array), np.int64)
    symbols_view = memoryview(symbols)
    lcp_view = memoryview(lcp)
    end = 0
    for idx, position, next_position in zip(
        *map(memoryview, (indices, suffix_array[indices], suffix_array[indices + 1]))
    ):
        end = max(end, position + min_length)
        while symbols_view[end] == symbols_view[end + next_position - position]:
            end += 1
        lcp_view[idx] = end - position
    return lcp


def _prune_distant_leaves(
    suffix_array: np.ndarray, lcp: np.ndarray, min_ratio: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leaves that are too far from every other leaf in their top-level interval to form a pair."""
    prev_lcp = np.append(0, lcp[:-1])
    max_distance = np.maximum(lcp, prev_lcp) // min_ratio
    indices = np.flatnonzero(max_distance)
    sort_keys = (
        np.cumsum(prev_lcp[indices] == 0) * 2 * len(suffix_array)
        + suffix_array[indices]
    )
    position_order = np.argsort(sort_keys)
    gaps = np.diff(
        sort_keys[position_order],
        prepend=-len(suffix_array),
        append=np.iinfo(np.int64).max // 2,
    )
    indices = indices[position_order]
    retained_indices = np.sort(
        indices[np.minimum(gaps[:-1], gaps[1:]) <= max_distance[indices]]
    )
    return suffix_array[retained_indices], np.minimum.reduceat(lcp, retained_indices)
