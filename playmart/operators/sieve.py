"""Bloom filter pruning that keeps rows with no possible match out of a join's shuffle.

The filter is built from the other side's join keys and broadcast as a table of bounded size. It has
no false negatives. False positives only add a few rows to the exact join that follows, so hash
collisions never affect the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import except_distinct
from playmart.scratch import ScratchSpace

WORD_BITS = 20
BITS_PER_KEY = 3


class BloomFilter:
    """Bloom filter over the 64-bit ``key_hash`` of ``keys``, stored in ``scratch`` if given."""

    def __init__(
        self, keys: DataFrame, key_hash: Column, scratch: ScratchSpace | None = None
    ) -> None:
        word_index, mask = _get_word_and_mask(F.col("_hash"))
        hashes = keys.select(key_hash.alias("_hash"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = (scratch or ScratchSpace(keys.sparkSession)).store(words)

    def passing(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._sifted(df, key_hash, True)

    def stopped(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(df, key_hash, False)

    def _sifted(self, df: DataFrame, key_hash: Column, keep_matches: bool) -> DataFrame:
        """Select matching or non-matching rows using a left join and a filter.

        Spark would push a later semi-join below an inner join, but not below the filter.
        """
        word_index, mask = _get_word_and_mask(F.col("_hash"))
        might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
        return (
            df.withColumn("_hash", key_hash)
            .join(F.broadcast(self._words), word_index == F.col("_word"), "left")
            .filter(might_contain if keep_matches else ~might_contain)
            .drop("_hash", "_word", "_bits")
        )


def except_distinct_prefiltered(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute ``except_distinct``, optimized for wide rows that are mostly new.

    Row hashes identify possible duplicates, and only those rows are shuffled and compared.
    """
    combined = df.withColumn("_new", F.lit(True)).unionByName(
        existing.select(*df.columns).withColumn("_new", F.lit(False))
    )
    row_hash = F.xxhash64(*df.columns)
    hash_counts = combined.groupBy(row_hash.alias("row_hash")).count()
    bloom = BloomFilter(hash_counts.filter(F.col("count") > 1), F.col("row_hash"))
    new, old = (
        combined.filter(F.col("_new") == is_new).drop("_new")
        for is_new in (True, False)
    )
    deduplicated = except_distinct(
        bloom.passing(new, row_hash), bloom.passing(old, row_hash)
    )
    return bloom.stopped(new, row_hash).unionByName(deduplicated)


def _get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the key's word index in the filter and its bit mask within that word."""
    shifts = (
        F.shiftright(key_hash, WORD_BITS + 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    return key_hash.bitwiseAND((1 << WORD_BITS) - 1), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
