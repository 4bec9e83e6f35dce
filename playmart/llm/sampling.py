"""Bounded training samples that do not depend on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERSAMPLING_FACTOR = 4
HASH_RESOLUTION = 1 << 53


def uniform_hash(value: Column, seed: int) -> Column:
    """Hash ``value`` to a uniform sample key in [0, 1). Sampling selects the smallest keys."""
    return (
        F.pmod(F.xxhash64(value, F.lit(seed)), F.lit(HASH_RESOLUTION)) / HASH_RESOLUTION
    )


def is_sample_candidate(
    sample_key: Column, sample_size: int, n_rows: Column | int
) -> Column:
    """Return whether a key could be among the ``sample_size`` smallest of ``n_rows`` keys.

    The threshold oversamples as a safety margin. A top-k alone would send ``sample_size`` rows from
    every task to a single node, however many tasks there are. Prefiltering reduces the total to a
    small multiple of ``sample_size``.
    """
    return sample_key * n_rows <= OVERSAMPLING_FACTOR * sample_size
