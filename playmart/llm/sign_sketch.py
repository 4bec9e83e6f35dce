"""SimHash sketches for estimating the angle between two vectors (Charikar, 2002).

Each bit records which side of a random hyperplane a vector lies on. A hyperplane separates two
vectors with probability ``angle / pi``, so the Hamming distance between sketches is binomial.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import to_binary_array, unpack_binary_array

SKETCH_BITS = 256


def compute_sketches(unit_vectors: np.ndarray, seed: int) -> pa.Array:
    """Return one binary sketch of ``SKETCH_BITS`` bits per row."""
    hyperplanes = np.random.default_rng([seed, 0, 1]).standard_normal(
        (unit_vectors.shape[1], SKETCH_BITS)
    )
    packed = np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
    return to_binary_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def unpack_signs(sketches: pa.Array) -> np.ndarray:
    """Unpack sketches into rows of 1 and -1, whose dot product is matching minus differing bits."""
    bits = np.unpackbits(unpack_binary_array(sketches, np.uint8)).reshape(
        -1, SKETCH_BITS
    )
    return 2 * bits.astype(np.float32) - 1


def compute_min_agreement(angle: float, miss_rate: float) -> int:
    """Return the dot product threshold for ``unpack_signs`` rows.

    At most a fraction ``miss_rate`` of the pairs at ``angle`` fall below it.
    """
    p_differ = min(angle / math.pi, 1)
    pmf = (
        math.comb(SKETCH_BITS, n_equal)
        * (1 - p_differ) ** n_equal
        * p_differ ** (SKETCH_BITS - n_equal)
        for n_equal in range(SKETCH_BITS)
    )
    return 2 * sum(cdf <= miss_rate for cdf in accumulate(pmf)) - SKETCH_BITS
