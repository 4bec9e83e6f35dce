"""Star schema audits: key integrity, reconciliation against the log, and data skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import filter_plays
from playmart.functions.numbers import sum_or_zero
from playmart.functions.times import utc_date
from playmart.matching.exact import (
    joined_row_count_agg,
    match_outcome_aggs,
    with_match_counts,
)
from playmart.operators.keys import find_key_violations
from playmart.operators.rows import union_all
from playmart.plans.star import PLAY_MATCH_COLUMNS, is_valid_play

FOREIGN_KEYS = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}


def primary_key_audit(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Report null and duplicate values in each dimension's primary key (its first column)."""
    reports = (
        find_key_violations(df, df.columns[0]).select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).cast("string").alias("key_value"),
            "n_rows",
        )
        for name, df in dimensions.items()
    )
    return union_all(reports)


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find user, song and artist ids in weighted ``facts`` that are missing from the dimensions."""
    key_map = F.create_map(
        *(
            col
            for name, key in FOREIGN_KEYS.items()
            for col in (F.lit(name), F.col(key))
        )
    )
    fact_keys = (
        facts.select(F.explode(key_map).alias("dimension", "key_value"), "n_facts")
        .filter(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value")
        .agg(F.sum("n_facts").alias("n_facts"))
    )
    keys_per_dimension = (
        dimensions[name].select(
            F.lit(name).alias("dimension"), F.col(key).alias("key_value")
        )
        for name, key in FOREIGN_KEYS.items()
    )
    dimension_keys = union_all(keys_per_dimension).distinct()
    return fact_keys.join(dimension_keys, ["dimension", "key_value"], "left_anti")


def reconcile_daily(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count each day's plays by outcome: rejected, unmatched, single match or multiple matches."""
    is_valid = F.coalesce(is_valid_play(), F.lit(False))
    plays = filter_plays(events).select(
        utc_date(F.col("ts")).alias("play_date"),
        is_valid.alias("kept"),
        *PLAY_MATCH_COLUMNS,
    )
    n_matches = F.when(F.col("kept"), F.col("n_matches"))
    daily_df = (
        with_match_counts(plays, catalogue)
        .groupBy("play_date")
        .agg(
            F.sum("n_plays").alias("n_plays"),
            sum_or_zero(F.when(~F.col("kept"), F.col("n_plays"))).alias("n_rejected"),
            *match_outcome_aggs(n_matches),
            joined_row_count_agg(n_matches).alias("n_facts"),
        )
    )
    n_matched = daily_df.n_single + daily_df.n_multiple
    n_valid = daily_df.n_plays - daily_df.n_rejected
    return daily_df.withColumn("match_rate", F.try_divide(n_matched, n_valid))


def measure_key_skew(
    df: DataFrame, table_name: str, key: str, weight: Column | None = None
) -> DataFrame:
    """Measure a table's skew on ``key``. Returns no rows if the key has no non-null values.

    The median is exact but needs little memory: N rows allow fewer than sqrt(2N) distinct
    group sizes, and only those are stored.
    """
    key_counts = df.groupBy(F.col(key).alias("key")).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("n")
    )
    has_key = F.col("key").isNotNull()
    largest_first = F.struct(
        (-F.col("n")).alias("minus_n"), F.col("key").cast("string").alias("key")
    )
    summary = key_counts.agg(
        F.sum("n").alias("n_rows"),
        sum_or_zero(F.when(~has_key, F.col("n"))).alias("n_null_keys"),
        F.count("key").alias("n_keys"),
        F.min(F.when(has_key, largest_first)).alias("top"),
        F.median(F.when(has_key, F.col("n"))).alias("median_rows"),
    )
    top_rows = -F.col("top.minus_n")
    return summary.filter(F.col("n_keys") > 0).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("column_name"),
        "n_rows",
        "n_null_keys",
        "n_keys",
        F.col("top.key").alias("top_key"),
        top_rows.alias("top_rows"),
        (top_rows / F.col("n_rows")).alias("top_share"),
        "median_rows",
    )
