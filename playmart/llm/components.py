"""Connected components of near-duplicates, and tiling for pairwise comparison in large buckets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.graphs import connected_components

EDGES_PER_SLICE = 1_000_000


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their connected component."""
    root = np.arange(n_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def link_components(
    edges_df: DataFrame, links_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Map each ``node`` connected to a smaller one to its ``component``, the smallest such node.

    ``edges_df`` is a materialized table of two long columns. Slices of bounded size are first
    contracted to star graphs in memory, so merging across slices needs few rounds of joins.
    """
    n_slices = max(1, math.ceil(edges_df.count() / links_per_slice))
    edges_df = edges_df.toDF("left", "right")

    def contract_slice(edges):
        endpoints = np.concatenate(
            (edges["left"].to_numpy(), edges["right"].to_numpy())
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        return pa.table(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )

    stars_df = (
        edges_df.withColumn(
            "slice", F.pmod(F.xxhash64("left", "right"), F.lit(n_slices))
        )
        .groupBy("slice")
        .applyInArrow(contract_slice, "node long, component long")
    )
    return stars_df if n_slices == 1 else connected_components(stars_df)


def tile_counts(n_active: Column, n_passive: Column, tile_size: int) -> list[Column]:
    """Return a bucket's ``active_tiles`` and total ``tiles`` counts.

    If there are too few passive members to fill a tile, they share the active tiles.
    """
    active_tiles = F.ceil(n_active / tile_size)
    return [
        active_tiles.alias("active_tiles"),
        (active_tiles + F.floor(n_passive / tile_size)).alias("tiles"),
    ]


def assign_cells(
    members_df: DataFrame, is_active: Column, band_width: int | None = None
) -> DataFrame:
    """Distribute the members of each ``bucket`` into cells of bounded size, sorted by ``cell``.

    Each member has a ``node`` and its bucket's ``tile_counts``. A ``diagonal`` cell holds one tile,
    which is compared with itself; other cells hold two, on ``side`` 0 and 1. Every pair with an
    active member is compared in exactly one cell, and passive tiles are never paired together.
    If ``band_width`` is set, tiles are paired only when their indices differ by less than that.
    """
    n_active_tiles = F.col("active_tiles")
    n_tiles = F.col("tiles")
    tile = F.col("tile")
    member_hash = F.xxhash64("bucket", "node")
    assigned_tile = F.when(
        is_active | (n_tiles == n_active_tiles), F.pmod(member_hash, n_active_tiles)
    ).otherwise(n_active_tiles + F.pmod(member_hash, n_tiles - n_active_tiles))
    width = n_tiles if band_width is None else F.lit(band_width)
    first_tile = F.greatest(tile - width + 1, F.lit(0))
    last_tile = (
        F.least(
            tile + width,
            F.when(tile < n_active_tiles, n_tiles).otherwise(n_active_tiles),
        )
        - 1
    )
    other_tile = F.col("other_tile")
    return (
        members_df.withColumn("tile", assigned_tile)
        .withColumn(
            "other_tile",
            F.explode(
                F.when(first_tile <= last_tile, F.sequence(first_tile, last_tile))
            ),
        )
        .withColumn(
            "cell",
            F.xxhash64(
                "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ),
        )
        .withColumn("side", (tile > other_tile).cast("int"))
        .withColumn("diagonal", tile == other_tile)
        .drop("tile", "other_tile", "active_tiles", "tiles")
        .repartition("cell")
        .sortWithinPartitions("cell", "side")
    )
