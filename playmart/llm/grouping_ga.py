"""A grouping genetic algorithm for bin packing (after Falkenauer, 1996).

A packing maps each item to a bin index, with bins numbered consecutively. Offspring inherit whole
bins rather than individual item assignments, since a well-filled bin is useful in any packing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

UNASSIGNED = -1
INJECTED_BINS = 6
DISSOLVED_BINS = 3
ORDER_NOISE = 0.03


class Island:
    """Evolves a population of packings of items with the given ``sizes`` into bins of ``capacity``."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes
        self.capacity = capacity
        self.rng = rng
        self.fewest_possible = max(
            -(-sizes.sum() // capacity), (2 * sizes > capacity).sum()
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants with a perturbed order."""
        empty_packing = np.full(len(self.sizes), UNASSIGNED)
        population = [self.best_fit(empty_packing)]
        while len(population) < count and not self.is_optimal(population[0]):
            population.append(self.best_fit(empty_packing, ORDER_NOISE))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the best ``size`` packings, best first."""
        ranked = sorted(
            ((self.cost(p), p) for p in population), key=lambda pair: pair[0]
        )
        for _ in range(generations):
            if self.is_optimal(ranked[0][1]):
                break
            receiver = ranked[self.rng.integers(len(ranked), size=2).min()][1]
            child = self.crossover(receiver, ranked[self.rng.integers(len(ranked))][1])
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled bins of ``donor`` into ``receiver``.

        Donor bins whose items are in underfilled receiver bins are preferred. Receiver bins that
        now hold duplicates are removed, along with a few of the emptiest as a mutation. The
        displaced items are reinserted by best fit.
        """
        slack = self.capacity - self.fills(receiver)
        donor_fill = self.fills(donor)
        underfill_weight = np.bincount(donor, slack[receiver] > 0) + 0.1
        bin_scores = (
            (donor_fill / self.capacity) ** 8
            * underfill_weight
            * self.rng.random(len(donor_fill))
        )
        injected = np.isin(
            donor, _top_k_indices(bin_scores, self.rng.integers(1, INJECTED_BINS + 1))
        )
        emptiest_bins = _top_k_indices(
            slack * self.rng.random(len(slack)), DISSOLVED_BINS
        )
        removed = np.isin(receiver, np.append(receiver[injected], emptiest_bins))
        child = np.where(
            injected, donor + len(slack), np.where(removed, UNASSIGNED, receiver)
        )
        return self.best_fit(child, ORDER_NOISE * self.rng.integers(8))

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Put each unassigned item, largest first, into the fullest bin with room for it."""
        assigned = packing != UNASSIGNED
        in_use = np.bincount(packing[assigned]) > 0
        packing = packing.copy()
        packing[assigned] = (np.cumsum(in_use) - 1)[packing[assigned]]
        slack = self.capacity - np.bincount(
            packing[assigned], self.sizes[assigned]
        ).astype(np.int64)
        items = np.flatnonzero(~assigned)
        noisy_sizes = self.sizes[items] * (
            1 + noise * self.rng.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_sizes, kind="stable")]

        bins_by_slack = defaultdict(list)
        for bin_id in np.flatnonzero(slack).tolist():
            bins_by_slack[int(slack[bin_id])].append(bin_id)
        slack_values = sorted(bins_by_slack)
        n_bins = len(slack)
        chosen_bins = []
        for size in self.sizes[items].tolist():
            idx = bisect_left(slack_values, size)
            if idx == len(slack_values):
                bin_id = n_bins
                remaining = self.capacity - size
                n_bins = n_bins + 1
            else:
                bin_id = bins_by_slack[slack_values[idx]].pop()
                remaining = slack_values[idx] - size
                if not bins_by_slack[slack_values[idx]]:
                    del slack_values[idx]
            if remaining:
                if not bins_by_slack[remaining]:
                    insort(slack_values, remaining)
                bins_by_slack[remaining].append(bin_id)
            chosen_bins.append(bin_id)
        packing[items] = chosen_bins
        return packing

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        return np.bincount(packing, self.sizes).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven fills, which are closer to freeing one."""
        fills = self.fills(packing)
        return len(fills), -int(fills @ fills)

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Return whether the packing meets the lower bound on the number of bins."""
        return packing.max() + 1 <= self.fewest_possible


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    return np.argpartition(-values, min(count, len(values)) - 1)[:count]
