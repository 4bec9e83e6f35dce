"""Surrogate key generation and checks for constraints that Parquet tables do not enforce."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import ScratchSpace

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
ROW_BITS = 33


class NotNullViolation(ValueError):
    """Raised when rows contain nulls in NOT NULL columns."""

    def __init__(self, table: str, null_counts: dict[str, int]) -> None:
        self.table = table
        self.null_counts = null_counts
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in null_counts.items()
        )
        super().__init__(f"null values in NOT NULL columns of {table}: {details}")


def require_not_null(df: DataFrame, columns: Sequence[str], table: str) -> None:
    """Raise ``NotNullViolation`` if any of ``columns`` contains a null.

    On a Parquet table, the null counts in the footer statistics avoid a scan of the data.
    """
    null_checks = [F.col(name).isNull() for name in columns]
    invalid_df = df.filter(reduce(or_, null_checks))
    _raise_on_nulls(
        table, columns, invalid_df.agg(*map(F.count_if, null_checks)).first()
    )


def _raise_on_nulls(
    table: str, columns: Sequence[str], null_counts: Sequence[int]
) -> None:
    if any(null_counts):
        raise NotNullViolation(
            table, {name: n for name, n in zip(columns, null_counts) if n}
        )


def assign_sequential_ids(
    df: DataFrame,
    id_col: str,
    start: int,
    step: int,
    scratch: ScratchSpace,
    not_null_cols: Sequence[str] = (),
    table: str = "",
) -> tuple[DataFrame, int]:
    """Prepend gapless ids ``start``, ``start + step``, ... and return the result and its row count.

    Rows are numbered within each partition and materialised, so losing an executor cannot change
    the ids. Per-partition counts then give the offsets that make the ranges contiguous. The rows
    are not sorted or shuffled, and duplicates get different ids. The same aggregation performs the
    ``require_not_null`` check on ``not_null_cols``.
    """
    materialized = scratch.store(
        df.withColumn("_slot", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_slot", ROW_BITS).cast("int")
    null_counts = (F.count_if(F.col(column).isNull()) for column in not_null_cols)
    partition_stats = (
        materialized.groupBy(partition_id).agg(F.count("*"), *null_counts).collect()
    )
    _raise_on_nulls(
        table,
        not_null_cols,
        [sum(counts) for counts in list(zip(*partition_stats))[2:]],
    )
    partition_sizes = {row[0]: row[1] for row in partition_stats}
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_index = offset + F.col("_slot").bitwiseAND((1 << ROW_BITS) - 1)
    return materialized.select(
        (row_index * step + start).alias(id_col), *df.columns
    ), sum(partition_sizes.values())


def with_identity(
    df: DataFrame, id_col: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Prepend a gapless identity column to ``df``, assigning ids in no particular order."""
    return assign_sequential_ids(
        df, id_col, start, step, ScratchSpace(df.sparkSession)
    )[0]


def with_ordered_identity(
    df: DataFrame, id_col: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Like ``with_identity``, but assign ids in sort order over all columns, nulls first.

    This costs a sort but makes the ids deterministic. A unique tiebreaker is added first, so that
    range partitioning can spread even duplicate rows across tasks.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        with_tiebreaker = scratch.store(
            df.withColumn("_copy", F.monotonically_increasing_id())
        )
        sorted_df = with_tiebreaker.repartitionByRange(
            *with_tiebreaker.columns
        ).sortWithinPartitions(*with_tiebreaker.columns)
        return with_identity(sorted_df.drop("_copy"), id_col, start, step)


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicated values of ``key``, with their row counts in ``n_rows``."""
    counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))
