"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import sum_or_zero


def total_facts() -> Column:
    """Return an aggregate expression for the total fact count, aliased as ``n_facts``."""
    return sum_or_zero(F.col("n_facts")).alias("n_facts")


def count_facts_where(condition: Column) -> Column:
    """Return an aggregate expression that counts the facts matching ``condition``."""
    return sum_or_zero(F.when(condition, F.col("n_facts")))


def count_facts_by(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``n_facts`` grouped by ``keys``."""
    return facts.groupBy(*keys).agg(total_facts())


def most_played_key(key: str) -> Column:
    """Return an aggregate expression for the ``key`` of the row with the highest ``n_facts``.

    Ties go to the smallest key.
    """
    return F.min(F.struct(-F.col("n_facts"), F.col(key)))[key]


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all rows of ``df`` as a scalar subquery."""
    return df.agg(F.sum(column)).scalar()
