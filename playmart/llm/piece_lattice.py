"""Viterbi segmentation of text into vocabulary pieces, using max-plus algebra.

The state of a path is its last piece. In a unigram model, any piece may follow any other and the
path with the highest total score is selected. In a BPE model, two pieces may be adjacent only if
merging their characters yields exactly those two pieces, and exactly one path satisfies this
constraint (Berglund and van der Merwe, 2023). A single recurrence therefore reproduces both
SentencePiece algorithms.

The recurrence is linear in max-plus algebra, so a span of text can be represented as a transfer
matrix from its entry states to its exit states. Multiplication of these matrices is associative.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from playmart.llm.arrays import (
    mix64,
    sizes_to_offsets,
    run_offsets,
    run_sums,
    expand_runs,
)

IMPOSSIBLE_SCORE = -np.inf
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SLOTS = 1 << 21
CHAR_BITS = 21
NO_CHAR = (1 << CHAR_BITS) - 1

# (piece, end offset)
State = tuple[str, int]


class Lattice:
    """Segmentation lattice for a vocabulary whose ``scores`` are merge priorities or log odds.

    Pieces are identified by their index in ``symbols``. The list ends with the characters that
    only occur inside pieces, followed by the empty string, a sentinel for the start of a text and
    for any other character. Out-of-vocabulary characters are treated as very low-scoring pieces.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self.scores, self.merges = scores, merges
        self.longest = max(map(len, scores))
        self.symbols = [*scores, *sorted(set("".join(scores)) - set(scores)), ""]
        self._numbers = {symbol: index for index, symbol in enumerate(self.symbols)}
        self._outside = self._numbers[""]
        self._lengths = np.array([max(len(symbol), 1) for symbol in self.symbols])
        unk_score = min(scores.values()) - UNKNOWN_PENALTY
        self._gains = np.array(
            [-1.0 if merges else scores.get(s, unk_score) for s in self.symbols]
        )
        self._verdicts = np.full(PAIR_CACHE_SLOTS, -1)
        self._histories: dict[str, list[tuple[float, str, str]] | None] = {}

    def find_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: UTF-8 byte offsets that no piece can span."""
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return split_mask

    def best_paths(
        self, texts: Sequence[str], prev_pieces: Sequence[str] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece indices of each text's best path, with per-text offsets.

        The search is vectorized across texts, one character per step. ``prev_pieces`` optionally
        gives the piece preceding each text. Use ``spell`` to convert the indices to text.
        """
        offsets = sizes_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        codes = _to_code_points(" ".join([*texts, ""]))
        codes[offsets[1:] - 1] = NO_CHAR
        score, last_piece = self._unreached(len(codes), 1)
        score[offsets[:-1]] = 0
        if prev_pieces is not None:
            last_piece[offsets[:-1], 0] = self._numbered(prev_pieces)
        self._forward(codes, expand_runs(np.diff(offsets))[1], score, last_piece)

        is_piece_end = np.zeros(len(codes), bool)
        starts = offsets[:-1]
        pos = offsets[1:] - 1
        while (active := pos > starts).any():
            starts, pos = starts[active], pos[active]
            is_piece_end[pos] = True
            pos = pos - self._lengths[last_piece[pos, 0]]
        ends = np.flatnonzero(is_piece_end)
        pieces = np.where(
            last_piece[ends, 0] == self._outside, ~codes[ends - 1], last_piece[ends, 0]
        )
        return pieces, sizes_to_offsets(run_sums(is_piece_end, offsets))

    def spell(self, piece: int) -> str:
        """Return the text of a piece index. Negative values encode out-of-vocabulary characters."""
        return self.symbols[piece] if piece >= 0 else chr(~piece)

    def states_at(self, text: str, boundary: int) -> list[State]:
        """Return the states whose piece could contain the last character before ``boundary``."""
        return [
            (text[start:end], end)
            for start in range(max(0, boundary - self.longest), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if end - start == 1 or text[start:end] in self.scores
        ] or [("", boundary)]

    def transfer(
        self, text: str, entries: Sequence[State], exits: Sequence[State], stop: int
    ) -> np.ndarray:
        """Return the matrix of best scores from ``entries`` to ``exits`` (states at ``stop``)."""
        origin = min(stop, *(end for _, end in entries))
        codes = np.append(_to_code_points(text[origin:stop]), NO_CHAR)
        score, last_piece = self._unreached(len(codes), len(entries))
        for lane, (piece, end) in enumerate(entries):
            if end < stop:
                score[end - origin, lane], last_piece[end - origin, lane] = (
                    0,
                    self._numbered([piece])[0],
                )
        self._forward(codes, np.arange(len(codes)), score, last_piece)

        pieces = self._numbered([piece for piece, _ in exits])
        starts = np.array([end - len(piece) - origin for piece, end in exits])
        matrix = self._extended(
            score[starts.clip(0)], last_piece[starts.clip(0)], pieces
        )
        matrix[starts < 0] = IMPOSSIBLE_SCORE
        is_same_state = np.array(
            [[entry == final for final in exits] for entry in entries]
        )
        return np.where(is_same_state, 0.0, matrix.T)

    def path(self, text: str, entry: State, final: State) -> list[str]:
        """Return the best sequence of pieces from ``entry`` (exclusive) to ``final`` (inclusive)."""
        if entry == final:
            return []
        inner_text = text[entry[1] : final[1] - len(final[0])]
        return [
            *map(self.spell, self.best_paths([inner_text], [entry[0]])[0]),
            final[0],
        ]

    def _forward(
        self,
        codes: np.ndarray,
        steps: np.ndarray,
        score: np.ndarray,
        last_piece: np.ndarray,
    ) -> None:
        """Run the Viterbi forward pass, updating ``score`` and ``last_piece`` in place.

        Both arrays are indexed by position and lane, with one lane per entry state. One backpointer
        per position is enough: unigram scores do not depend on the previous piece, and BPE allows
        only one valid path to a position. Positions with the same step are independent.
        """
        starts, pieces = self._edges(codes)
        steps = steps.astype(np.min_scalar_type(len(steps) and steps.max()))[starts]
        order = np.argsort(steps, kind="stable")
        for lo, hi in pairwise(run_offsets(steps[order]).tolist()):
            start = starts[order[lo:hi]]
            piece = pieces[order[lo:hi]]
            candidates = self._extended(score[start], last_piece[start], piece)
            end = start + self._lengths[piece]
            edge, lane = np.nonzero(candidates > score[end])
            score[end[edge], lane], last_piece[end[edge], lane] = (
                candidates[edge, lane],
                piece[edge],
            )

    def _extended(
        self, score: np.ndarray, last_piece: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the path scores after appending each row's piece."""
        new_score = score + self._gains[pieces, None]
        if self.merges:
            new_score[~self._may_follow(last_piece, pieces)] = IMPOSSIBLE_SCORE
        return new_score

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie to find the start offset and index of every piece in ``codes``."""
        keys, children = self._trie
        starts = np.flatnonzero(codes != NO_CHAR)
        nodes = np.full(len(starts), self._outside)
        edges = []
        for depth in range(self.longest):
            lookup_keys = nodes << CHAR_BITS | codes[starts + depth]
            slots = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
            matched = keys[slots] == lookup_keys
            nodes = np.where(matched, children[slots], self._outside)
            is_piece = nodes < self._outside + (depth == 0)
            edges.append((starts[is_piece], nodes[is_piece]))
            starts, nodes = starts[matched], nodes[matched]
            if not len(starts):
                break
        return tuple(map(np.concatenate, zip(*edges)))

    def _may_follow(self, last_piece: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Evaluate ``_merges_to`` for each lane's last piece and its row's next piece.

        Results are memoized in a fixed-size hash table.
        """
        pairs = last_piece * len(self.symbols) + pieces[:, None]
        cached = self._verdicts[self._slots(pairs)]
        if (is_miss := cached >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            left_ids, right_ids = (
                ids.tolist() for ids in np.divmod(new_pairs, len(self.symbols))
            )
            symbol_pairs = (
                (self.symbols[a], self.symbols[b]) for a, b in zip(left_ids, right_ids)
            )
            results = new_pairs << 1 | np.array(
                [not b or self._merges_to(a, b) for a, b in symbol_pairs]
            )
            self._verdicts[self._slots(new_pairs)], cached[is_miss] = (
                results,
                results[inverse],
            )
        return cached & 1 == 1

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return mix64(pairs).view(np.int64) & (PAIR_CACHE_SLOTS - 1)

    def _numbered(self, pieces: Sequence[str]) -> np.ndarray:
        return np.array([self._numbers.get(piece, self._outside) for piece in pieces])

    def _unreached(
        self, n_positions: int, n_lanes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        shape = (n_positions, n_lanes)
        return np.full(shape, IMPOSSIBLE_SCORE), np.full(shape, self._outside)

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (node, character) keys and their child nodes. A piece's index is its node ID."""
        nodes = dict(self._numbers)
        for symbol in self.symbols:
            for length in range(2, len(symbol)):
                nodes.setdefault(symbol[:length], len(nodes))
        transitions = [
            (nodes[s[:-1]] << CHAR_BITS | ord(s[-1]), node)
            for s, node in nodes.items()
            if s
        ]
        return tuple(np.array(sorted(transitions)).T.copy())

    def _merges_to(self, left: str, right: str) -> bool:
        """Return whether applying BPE to ``left + right`` yields exactly these two pieces.

        Replays the merges of each side and fails if a cross-boundary pair ever takes priority.
        """
        left_history = self._history(left)
        right_history = self._history(right)
        if left_history is None or right_history is None:
            return False
        i = j = 0
        while left:
            (left_score, _, last), (right_score, first, _) = (
                left_history[i],
                right_history[j],
            )
            cross_score = self.scores.get(last + first, IMPOSSIBLE_SCORE)
            if cross_score > left_score and cross_score >= right_score:
                return False
            if left_score < right_score:
                j += 1
            elif left_score > IMPOSSIBLE_SCORE:
                i += 1
            else:
                break
        return True

    def _history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Return (priority, first symbol, last symbol) before each merge within ``piece``.

        Returns None if the merges do not produce the piece.
        """
        if piece not in self._histories:
            symbols, history = list(piece), []
            while len(symbols) > 1:
                pair_scores = [
                    self.scores.get(a + b, IMPOSSIBLE_SCORE)
                    for a, b in pairwise(symbols)
                ]
                if (best_score := max(pair_scores)) == IMPOSSIBLE_SCORE:
                    break
                history.append((best_score, symbols[0], symbols[-1]))
                merge_idx = pair_scores.index(best_score)
                symbols[merge_idx] += symbols.pop(merge_idx + 1)
            history.append((IMPOSSIBLE_SCORE, piece, piece))
            self._histories[piece] = history if len(symbols) <= 1 else None
        return self._histories[piece]

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table marking the byte pairs that form a character boundary no piece spans."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        data = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.scores), np.uint8
        )
        separable[data[:-1], data[1:]] = False
        return separable.ravel()


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product: ``out[i, j] = max_k(left[i, k] + right[k, j])``."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of a matrix chain, including both ends.

    Adjacent matrices are multiplied pairwise in a tree reduction. The down-sweep then recovers each
    product's best intermediate state from its entry and final states.
    """
    if len(matrices) == 1:
        return list(map(int, np.unravel_index(matrices[0].argmax(), matrices[0].shape)))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [max_plus_matmul(*pair) for pair in pairs]
    parent_states = find_best_boundary_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), entry, final in zip(pairs, parent_states, parent_states[1:]):
        states += (entry, int((left[entry] + right[:, final]).argmax()))
    return states + parent_states[len(pairs) :]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
