"""Joins that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playmart.functions.numbers import abs_diff, is_finite

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
BIN_WIDTH_IN_TOLERANCES = 4
NULL_KEY_SALT_BUCKETS = 1 << 14


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys on the left can be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Joining to an aggregate
    on the same key, or grouping by that key afterwards, silently disables the optimisation. Adding
    the key hash as an extra join column gives the join its own partitioning and avoids both cases.
    The right side is still broadcast if Spark finds it to be small.

    Left rows with a null key never match, so they can go to any task. If ``spread_by`` is given,
    they are salted by those columns instead of all landing in one partition.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    left_hash = key_hash
    if spread_by:
        has_key = reduce(and_, (F.col(name).isNotNull() for name in join_keys))
        left_hash = F.when(has_key, key_hash).otherwise(
            F.xxhash64(*spread_by) % NULL_KEY_SALT_BUCKETS
        )
    return (
        left.withColumn("_key_hash", left_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    on: Mapping[str, str],
    range_cols: tuple[str, str],
    tolerance: float,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal ``on`` columns whose ``range_cols`` differ by less than ``tolerance``.

    ``on`` maps left column names to right column names, and the two sides must not share any column
    name. All matches are returned, not just the nearest; nulls never match.

    This is a binned range join: each right row is replicated to the one or two bins that its
    tolerance interval overlaps. The bin is part of the join key, so a left row is not compared with
    every right row for its key. The bin also serves the same purpose as the hash in
    ``join_skewed``, so a key with many left rows is split across tasks.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    left_value = F.col(range_cols[0])
    right_value = F.col(range_cols[1])
    bin_width = float(tolerance * BIN_WIDTH_IN_TOLERANCES)
    bins = [
        F.floor((right_value.cast("double") + offset) / bin_width)
        for offset in (-tolerance, tolerance)
    ]
    binned_right = right.filter(is_finite(right_value)).withColumn(
        "_bin", F.explode(F.array_distinct(F.array(*bins)))
    )
    conditions = [
        F.col(left_key) == F.col(right_key) for left_key, right_key in on.items()
    ]
    conditions.append(F.floor(left_value.cast("double") / bin_width) == F.col("_bin"))
    conditions.append(abs_diff(left_value, right_value) < tolerance)
    return left.join(binned_right, reduce(and_, conditions), how).drop("_bin")


def flag_new_rows(df: DataFrame, existing_df: DataFrame, flag_col: str) -> DataFrame:
    """Return the distinct rows of both inputs, setting ``flag_col`` on those not in ``existing_df``.

    All columns of ``df`` are compared using null-safe equality. A single aggregation is used
    instead of a join, so duplicates are combined before the shuffle.
    """
    flagged = df.withColumn(flag_col, F.lit(True)).unionByName(
        existing_df.select(*df.columns).withColumn(flag_col, F.lit(False))
    )
    return flagged.groupBy(*df.columns).agg(F.min(flag_col).alias(flag_col))


def except_distinct(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``."""
    return flag_new_rows(df, existing_df, "_new").filter("_new").drop("_new")


def measure_size_bytes(df: DataFrame) -> int:
    """Run a Spark job to estimate the in-memory size of ``df``. Assumes a flat schema."""
    row_size: Column = F.lit(16 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def broadcast_join_if_small(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a materialised dimension, broadcasting it if its measured size is small enough.

    Above ``limit_bytes``, fall back to a sort-merge join that splits hot keys.
    """
    if measure_size_bytes(dimension) <= limit_bytes:
        return facts.join(
            F.broadcast(dimension), [on] if isinstance(on, str) else list(on), "left"
        )
    return join_skewed(facts, dimension.hint("merge"), on, "left")
