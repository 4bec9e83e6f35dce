"""Order-dependent calculations over groups that are too large for one task.

A window function sends a whole group to one task, and adaptive query execution cannot split it.
These operators split each group into blocks, process the blocks in parallel, and then pass only one
or two rows per block through a second window to propagate results across block boundaries.

``block`` must be non-decreasing in ``order_by`` order, for example a timestamp truncated to the hour.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.operators.joins import join_skewed
from playmart.operators.rows import count_duplicates
from playmart.scratch import ScratchSpace

VALUES_PER_BLOCK = 1 << 20
TIE_BREAK_PREFIX_CHARS = 2


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str | Column],
    lag_cols: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct column ``output_col`` with the ``lag_cols`` of the previous row in the group.

    The struct is null for a group's first row. ``order_by`` must have no ties within a group; use
    descending order to get the next row instead.
    """
    lag_struct = F.struct(*lag_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = df.withColumn("_block", block).withColumns(
        {
            output_col: F.lag(lag_struct).over(block_window),
            "_closes_block": F.lead(F.lit(True)).over(block_window).isNull(),
        }
    )
    is_block_start = F.col(output_col).isNull()
    block_starts = (
        lagged.filter(is_block_start | F.col("_closes_block"))
        .withColumn(
            "_before",
            F.lag(lag_struct).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        .filter(is_block_start)
        .select(*df.columns, F.col("_before").alias(output_col))
    )
    return (
        lagged.filter(~is_block_start)
        .select(*df.columns, output_col)
        .unionByName(block_starts)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    Keys may be null; ``block`` and ``value`` must not be.
    """
    with_blocks = df.withColumns({"_group": F.struct(F.lit(0), *keys), "_block": block})
    group_window = Window.partitionBy("_group").orderBy("_block")
    offsets = (
        with_blocks.groupBy("_group", "_block")
        .agg(F.sum(value).alias("_total"))
        .withColumn("_offset", F.sum("_total").over(group_window) - F.col("_total"))
        .drop("_total")
    )
    running_window = (
        Window.partitionBy("_group", "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return with_blocks.join(offsets, ["_group", "_block"]).select(
        *df.columns,
        (F.col("_offset") + F.sum(value).over(running_window)).alias(output_col),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``."""
    return with_running_total(df, keys, block, order_by, F.lit(1), output_col)


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count: str, item_col: str, output_col: str
) -> DataFrame:
    """Rank each group's distinct string items by ``count``, descending.

    Ties are broken by item, ascending. Counts have low cardinality and very many items share the
    low ones, so blocks are further split by item prefix.
    """
    block = F.struct(-F.col(count), F.substring(item_col, 1, TIE_BREAK_PREFIX_CHARS))
    return with_row_number(df, keys, block, [item_col], output_col)


def range_partition_by_weight(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    n_partitions: int,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into sorted partitions of roughly equal total weight.

    No partition exceeds the mean weight by more than its heaviest row, whereas Spark's range
    partitioning balances only row counts, based on a sample. Weights must be positive integers.
    Running totals are computed within each range and materialised in ``scratch``, then offset by
    the totals of the preceding ranges.
    """
    if n_partitions <= 1:
        return df.coalesce(1).sortWithinPartitions(*order_by)
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    materialized = (scratch or ScratchSpace(df.sparkSession)).store(
        df.repartitionByRange(*order_by)
        .withColumn("_block", F.spark_partition_id())
        .withColumn("_upto", F.sum(weight_col).over(running_window))
    )
    block_totals = dict(materialized.groupBy("_block").agg(F.max("_upto")).collect())
    offsets = list(
        accumulate(
            (block_totals.get(i, 0) for i in range(max(block_totals, default=0) + 1)),
            initial=0,
        )
    )
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_block")]
    midpoint = offset + F.col("_upto") - F.col(weight_col) / 2
    partition_id = (midpoint * (n_partitions / max(offsets[-1], 1))).cast("int")
    return (
        materialized.repartitionById(n_partitions, partition_id)
        .select(df.columns)
        .sortWithinPartitions(*order_by)
    )


def exact_median(
    df: DataFrame, key: str, value_col: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of the integer column ``value_col`` for each non-null ``key``.

    Avoids Spark's built-in ``median``, which collects all of a group's distinct values in one task.
    """
    histogram = count_duplicates(
        df.filter(F.col(value_col).isNotNull()).select(key, value_col), "_n"
    )
    group_sizes = histogram.groupBy(key).agg(F.sum("_n").alias("_size"))
    block = int_div(F.col(value_col), VALUES_PER_BLOCK)
    cumulative_counts = with_running_total(
        histogram, [key], block, [value_col], F.col("_n"), "_upto"
    )
    ends_at_or_after_midpoint = 2 * F.col("_upto") >= F.col("_size")
    starts_at_or_before_midpoint = 2 * (F.col("_upto") - F.col("_n")) <= F.col("_size")
    return (
        join_skewed(cumulative_counts, group_sizes, key)
        .filter(ends_at_or_after_midpoint & starts_at_or_before_midpoint)
        .groupBy(key)
        .agg(F.avg(value_col).alias(output_col))
    )
