"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

A unit vector is rotated pseudo-randomly and hashed to the nearest signed axis. A rotation is three
rounds of random sign flips and a fast Hadamard transform. Each table's bucket key combines several
such hashes, and a vector also probes the next closest buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from playmart.llm.arrays import mix64

ROTATION_ROUNDS = 3
TARGET_BUCKET_SIZE = 32
SAMPLE_PAIRS = 2000
NO_COLLISION = np.iinfo(np.int64).max


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    n_rows, n_columns = columns.shape
    result = columns / math.sqrt(n_rows)
    for stage in range(n_rows.bit_length() - 1):
        halves = result.reshape(-1, 2, n_columns << stage)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """An LSH with ``tables`` tables of ``2 ** bits`` buckets. Pads vectors to ``dimensions``."""

    dimensions: int
    bits: int
    probes: int
    tables: int = 1
    seed: int = 0

    @classmethod
    def for_recall(
        cls,
        input_dim: int,
        n_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> CrossPolytopeHasher:
        """Create a hasher with small buckets and enough tables to reach ``recall`` at ``cosine``.

        The per-table collision probability does not depend on the data, so it is estimated from
        random pairs with exactly that cosine similarity. More similar pairs have higher recall.
        """
        dimensions = 1 << max(1, (input_dim - 1).bit_length())
        bits = max(2, math.ceil(math.log2(max(1, n_vectors / TARGET_BUCKET_SIZE))))
        base_hasher = cls(dimensions, bits, min(probes, 1 << (bits - 1)), 1, seed)
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, SAMPLE_PAIRS, dimensions)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collided = (
            first_collision(base_hasher.buckets(left), base_hasher.buckets(right))
            != NO_COLLISION
        )
        collision_prob = min(max(collided.mean(), 1 / SAMPLE_PAIRS), 0.95)
        return replace(
            base_hasher,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        padded = np.zeros((self.dimensions, len(unit_vectors)))
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket keys of the lowest-cost axis combinations for one table.

        An axis costs the squared gap between its projection and that of the nearest axis.
        """
        rng = np.random.default_rng([self.seed, table])
        n_vectors = columns.shape[1]
        bits_per_hash = self.dimensions.bit_length()
        keys, costs = np.full((n_vectors, 1), table + 1, np.uint64), np.zeros(
            (n_vectors, 1)
        )
        for bit_offset in range(0, self.bits, bits_per_hash):
            rotated = columns
            for signs in rng.choice((-1.0, 1.0), (ROTATION_ROUNDS, self.dimensions, 1)):
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated[
                : 1 << (min(bits_per_hash, self.bits - bit_offset) - 1)
            ].T
            projections = np.hstack((coordinates, -coordinates))
            nearest_axes = np.argsort(-projections, axis=1, kind="stable")[
                :, : self.probes
            ]
            projections = np.take_along_axis(projections, nearest_axes, axis=1)
            axis_costs = (projections[:, :1] - projections) ** 2
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(n_vectors, -1)
            keys = (
                mix64(keys)[:, :, None] + nearest_axes.astype(np.uint64)[:, None]
            ).reshape(n_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            costs, keys = (
                np.take_along_axis(a, best_probes, axis=1) for a in (costs, keys)
            )
        return mix64(keys).view(np.int64)


def first_collision(left_buckets: np.ndarray, right_buckets: np.ndarray) -> np.ndarray:
    """Return the first bucket in which each pair of vectors collides, or ``NO_COLLISION``.

    A pair collides when one vector probes the other's primary bucket.
    """
    collisions = np.full(len(left_buckets), NO_COLLISION)
    for table in reversed(range(left_buckets.shape[1])):
        a = left_buckets[:, table]
        b = right_buckets[:, table]
        left_collisions = np.where((a[:, :1] == b).any(axis=1), a[:, 0], NO_COLLISION)
        right_collisions = np.where((b[:, :1] == a).any(axis=1), b[:, 0], NO_COLLISION)
        table_collisions = np.minimum(left_collisions, right_collisions)
        collisions = np.where(
            table_collisions != NO_COLLISION, table_collisions, collisions
        )
    return collisions


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
