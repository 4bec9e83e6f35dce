"""Helpers to union, deduplicate, rank and replicate rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REPEAT_CHUNK_SIZE = 10_000
SMALL_REPEAT_COUNT = 100


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Mapping[str, str]
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows without starting a Python worker."""
    fields = ", ".join(f"`{name}`: {data_type}" for name, data_type in schema.items())
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows])
    values = F.from_json(F.lit(rows_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def order_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for ``columns``, with nulls last."""
    return [F.col(name).asc_nulls_last() for name in columns]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the rank limit down to each map task before the shuffle, so the window receives at
    most ``limit`` rows per group from each task, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def count_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Return the distinct rows of ``df``, with their occurrence counts in ``output_col``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(output_col))


def digest(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of ``columns`` to shuffle in place of the full values.

    Spark's hash functions skip nulls, so each column's null flag is hashed as well.
    """
    null_flags = [F.isnull(name) for name in columns]
    return [F.xxhash64(F.lit(seed), *null_flags, *columns) for seed in range(2)]


def explode_by_count(
    df: DataFrame, count: str, index_col: str, max_count: int | None = None
) -> DataFrame:
    """Repeat each row ``count`` times, numbering the copies from 1 in ``index_col``.

    Indices are generated in chunks that are first repartitioned evenly, so a huge count neither
    builds one huge array nor lands on a single task. The shuffle is skipped if ``max_count``, a
    known upper bound on the counts, is at most ``SMALL_REPEAT_COUNT``; the result is the same
    either way.
    """
    n_copies = F.col(count).cast("bigint")
    chunk_end = F.least(n_copies, F.col("_chunk") + (REPEAT_CHUNK_SIZE - 1))
    chunk_starts = F.sequence(F.lit(1), n_copies, F.lit(REPEAT_CHUNK_SIZE))
    chunks = df.filter(n_copies > 0).withColumn("_chunk", F.explode(chunk_starts))
    if max_count is None or max_count > SMALL_REPEAT_COUNT:
        # Without an explicit partition count, AQE would coalesce the tiny pre-explode partitions.
        chunks = chunks.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
    return chunks.withColumn(
        index_col, F.explode(F.sequence("_chunk", chunk_end))
    ).drop("_chunk")


def repeat_rows(df: DataFrame, count: str, max_count: int | None = None) -> DataFrame:
    """Repeat each row by the value in its ``count`` column; the inverse of ``count_duplicates``."""
    return explode_by_count(df, count, "_copy", max_count).drop("_copy", count)
