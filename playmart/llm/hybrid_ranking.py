"""Top-k retrieval for one query on one shard, combining term-at-a-time and document-at-a-time scoring.

Short posting lists are cheap to scan in full, so they are summed term at a time. The result is
treated as one more posting list, whose upper bound is its true maximum rather than the far larger
sum of the per-term bounds. With that tight bound, MaxScore (Turtle and Flood, 1995) skips most of
the long lists. The hybrid is due to Fontoura, Josifovski, Liu, Venkatesan, Zhu and Zien (2011).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np


class ScoredPostings:
    """A posting list: ascending document ids, their score contributions and the maximum of those."""

    def __init__(self, docs: np.ndarray, gains: np.ndarray) -> None:
        self.docs = docs
        self.gains = gains
        self.bound = int(gains.max())

    def times(self, factor: int) -> ScoredPostings:
        """Return the postings scaled for a term that occurs ``factor`` times in the query."""
        return self if factor == 1 else ScoredPostings(self.docs, self.gains * factor)


def top_k_documents(
    posting_lists: Sequence[ScoredPostings],
    k: int,
    max_short_length: int,
    floor: int = 1,
) -> list[tuple[int, int]]:
    """Return the top ``k`` positive-scoring ``(score, doc)`` pairs, best first, ties by lowest id.

    Scores below ``floor`` are excluded, so pruning can start at the first document.
    ``max_short_length`` controls which lists are merged up front and never changes the result.
    """
    if sum(postings.bound for postings in posting_lists) < floor:
        return []
    short_lists = [
        postings for postings in posting_lists if len(postings.docs) <= max_short_length
    ]
    lists_to_scan = [
        postings for postings in posting_lists if len(postings.docs) > max_short_length
    ]
    threshold = floor - 1
    if short_lists:
        accumulators = merge_postings(short_lists)
        lists_to_scan.append(accumulators)
        if len(accumulators.docs) >= k:
            threshold = max(
                threshold, int(np.partition(accumulators.gains, -k)[-k]) - 1
            )
    return _max_score_top_k(lists_to_scan, k, threshold)


def merge_postings(posting_lists: Sequence[ScoredPostings]) -> ScoredPostings:
    """Merge posting lists into one, summing the score contributions for each document."""
    docs, doc_idx = np.unique(
        np.concatenate([postings.docs for postings in posting_lists]),
        return_inverse=True,
    )
    scores = np.zeros(len(docs), np.int64)
    np.add.at(
        scores, doc_idx, np.concatenate([postings.gains for postings in posting_lists])
    )
    return ScoredPostings(docs, scores)


def _max_score_top_k(
    posting_lists: list[ScoredPostings], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Run MaxScore: scan documents in order, keeping those that score above the rising ``threshold``.

    Non-essential lists, whose combined upper bounds do not exceed the threshold, generate no
    candidates. Their cursors advance only to documents that can still enter the top ``k``.
    """
    posting_lists = sorted(posting_lists, key=lambda postings: postings.bound)
    docs = [memoryview(postings.docs) for postings in posting_lists]
    gains = [memoryview(postings.gains) for postings in posting_lists]
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    cursors = [0] * len(posting_lists)
    n_nonessential = bisect_right(cumulative_bounds, threshold)
    cursor_heap = sorted(
        (docs[i][0], i) for i in range(n_nonessential, len(posting_lists))
    )
    top_k: list[tuple[int, int]] = []
    while cursor_heap:
        doc, score = cursor_heap[0][0], 0
        while cursor_heap and cursor_heap[0][0] == doc:
            i = cursor_heap[0][1]
            score += gains[i][cursors[i]]
            cursors[i] += 1
            if cursors[i] < len(docs[i]):
                heapq.heapreplace(cursor_heap, (docs[i][cursors[i]], i))
            else:
                heapq.heappop(cursor_heap)
        for i in reversed(range(n_nonessential)):
            if score + cumulative_bounds[i] <= threshold:
                break
            cursors[i] = bisect_left(docs[i], doc, cursors[i])
            if cursors[i] < len(docs[i]) and docs[i][cursors[i]] == doc:
                score += gains[i][cursors[i]]
        if score > threshold:
            (heapq.heappush if len(top_k) < k else heapq.heapreplace)(
                top_k, (score, -doc)
            )
            if len(top_k) == k:
                threshold = top_k[0][0]
                n_nonessential = bisect_right(cumulative_bounds, threshold)
                cursor_heap = sorted(
                    entry for entry in cursor_heap if entry[1] >= n_nonessential
                )
    return [(score, -negated_doc) for score, negated_doc in sorted(top_k, reverse=True)]
