"""Assign each vector to one verification block, together with its most likely matches.

Most vectors go to their primary bucket in the first hash table. A large group of near-duplicates
creates a hot bucket in every table, so a vector that probes hot buckets goes to the largest one,
which co-locates the group. Vectors within half the threshold angle of the group's centroid form a
tight block. By the triangle inequality they all match each other, so they need no comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import flatten_list_array, to_list_array, expand_runs
from playmart.llm.batches import with_arrow_columns
from playmart.llm.cross_polytope import CrossPolytopeHasher, normalize_rows
from playmart.llm.sign_sketch import compute_sketches
from playmart.operators.joins import join_skewed
from playmart.scratch import ScratchSpace

# Prevents rounding errors from including a vector that lies just outside a tight block.
COSINE_MARGIN = 1e-9
SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class LshConfig:
    """Hashing and sketching settings, and the minimum cosine similarity for a match."""

    hasher: CrossPolytopeHasher
    threshold: float

    @property
    def angle(self) -> float:
        """The maximum angle between matching vectors."""
        return math.acos(self.threshold)

    def units(self, vectors: pa.Array) -> np.ndarray:
        """Convert non-zero vectors to zero-padded, double-precision unit vectors."""
        values, offsets = flatten_list_array(vectors)
        matrix = np.zeros((len(vectors), self.hasher.dimensions))
        matrix[expand_runs(np.diff(offsets))] = values
        return normalize_rows(matrix)

    def hashed(self, vectors: pa.Array, space_keys: pa.Array) -> list:
        """Return each vector's buckets, by table with the primary bucket first, and its sketch."""
        unit_vectors = self.units(vectors)
        keys = self.hasher.buckets(unit_vectors) ^ space_keys.to_numpy()[:, None, None]
        return [
            _matrix_to_list_array(keys.reshape(len(unit_vectors), -1)),
            compute_sketches(unit_vectors, self.hasher.seed),
        ]

    def directions(self, vectors: pa.Array) -> list:
        """Return the result of ``units`` as a list column."""
        return [_matrix_to_list_array(self.units(vectors))]

    def around(self, vectors: pa.Array, pivots: pa.Array) -> list:
        """Return whether each vector is within ``angle / 2`` of its pivot, and the pivot sketch."""
        centroids = self.units(pivots)
        cosines = (self.units(vectors) * centroids).sum(axis=1)
        is_near = cosines >= math.cos(self.angle / 2) + COSINE_MARGIN
        return [is_near, compute_sketches(centroids, self.hasher.seed)]


def is_tight_block(block: Column | np.ndarray) -> Column | np.ndarray:
    """Return whether a block is tight. Tight blocks have negative keys so that they sort first."""
    return block < 0


def get_search_key(node: Column, block: Column) -> Column:
    """Return the block key for a tight block, which searches as a unit, and otherwise the node."""
    return F.when(is_tight_block(block), block).otherwise(node)


def assign_blocks(
    points: DataFrame,
    geometry: LshConfig,
    hot_bucket_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each ``node`` with its ``copies``, ``block``, ``buckets`` and ``sketch``.

    A bucket is hot if more than ``hot_bucket_threshold`` vectors probe it. All members of a tight
    block use the sketch of its centroid.
    """
    with ScratchSpace(points.sparkSession) as staging:
        added_schema = "buckets array<long>, sketch binary"
        hashed = with_arrow_columns(
            points, geometry.hashed, added_schema, "vector", "space"
        )
        hashed = staging.store(hashed.select("node", "copies", "buckets", "sketch"))
        probes = hashed.select("node", F.explode("buckets").alias("crowd"))
        hot_buckets = staging.store(
            probes.groupBy("crowd")
            .count()
            .filter(F.col("count") > hot_bucket_threshold)
        )
        largest_buckets = (
            join_skewed(probes, hot_buckets, "crowd")
            .groupBy("node")
            .agg(F.max(F.struct("count", "crowd"))["crowd"].alias("crowd"))
        )
        members = staging.store(
            points.select("node", "vector").join(staging.store(largest_buckets), "node")
        )
        with_pivots = join_skewed(members, _compute_pivots(members, geometry), "crowd")
        added_schema = "tight boolean, centre binary"
        classified = with_arrow_columns(
            with_pivots, geometry.around, added_schema, "vector", "pivot"
        )
        classified = staging.store(
            classified.select("node", "crowd", "tight", "centre")
        )

        is_tight = F.col("tight")
        key = F.coalesce("crowd", F.col("buckets")[0])
        block = F.when(is_tight, key.bitwiseOR(SIGN_BIT)).otherwise(
            key.bitwiseAND(~SIGN_BIT)
        )
        sketch = F.when(is_tight, F.col("centre")).otherwise(F.col("sketch"))
        return scratch.store(
            hashed.join(classified, "node", "left").select(
                "node",
                "copies",
                block.alias("block"),
                "buckets",
                sketch.alias("sketch"),
            )
        )


def _compute_pivots(members: DataFrame, geometry: LshConfig) -> DataFrame:
    """Sum each hot bucket's unit vectors with map-side aggregation, dropping zero sums."""
    return (
        with_arrow_columns(
            members, geometry.directions, "direction array<double>", "vector"
        )
        .select("crowd", F.posexplode("direction").alias("axis", "value"))
        .groupBy("crowd", "axis")
        .agg(F.sum("value").alias("total"))
        .groupBy("crowd")
        .agg(
            F.array_sort(F.collect_list(F.struct("axis", "total")))["total"].alias(
                "pivot"
            )
        )
        .filter(F.exists("pivot", lambda total: total != 0))
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
