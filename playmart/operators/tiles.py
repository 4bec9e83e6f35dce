"""Tiled self-join that spreads a group's pairwise comparisons across tasks.

A large group is hash-partitioned into slices, and each pair of slices is joined as a separate tile.
The total work is still quadratic in the group size, so callers should prune their groups first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_SIZE = 1_000
TILE_COLUMNS = ["_left_slice", "_right_slice"]


def generate_pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    group_size: Column,
    carry: Sequence[str] = (),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each unordered pair within a group once, as the structs ``left`` and ``right``.

    ``left`` has the smaller ``id_col``. ``group_size`` must be the same for all rows of a group.
    A small group forms a single tile.
    """
    n_slices = F.ceil(group_size / slice_size)

    def replicate_to_tiles(
        side: str, slice_col: str, other_slice_col: str
    ) -> DataFrame:
        return df.select(
            *group_cols,
            F.struct(id_col, *carry).alias(side),
            F.pmod(F.xxhash64(id_col), n_slices).alias(slice_col),
            F.explode(F.sequence(F.lit(0), n_slices - 1)).alias(other_slice_col),
        )

    return (
        replicate_to_tiles("left", *TILE_COLUMNS)
        .join(
            replicate_to_tiles("right", *reversed(TILE_COLUMNS)),
            [*group_cols, *TILE_COLUMNS],
        )
        .filter(F.col("left")[id_col] < F.col("right")[id_col])
        .drop(*TILE_COLUMNS)
    )
