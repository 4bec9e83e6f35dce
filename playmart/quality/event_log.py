"""Deduplication and completeness checks for the staged event log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    EVENT_KEY,
    SESSION_KEY,
    has_listener,
    is_error,
    has_valid_ts,
)
from playmart.functions.numbers import int_div
from playmart.functions.times import utc_date
from playmart.operators.ordered import with_lag
from playmart.operators.rows import first_per_group, order_nulls_last
from playmart.tables import TableSpec
from playmart.tables.schema import STAGING_EVENTS

CLEAN_EVENTS = TableSpec("clean_events", STAGING_EVENTS.types)

POSITIONS_PER_BLOCK = 65_536
BASELINE_DAYS = 7
NORMAL_VOLUME_RATIO_RANGE = (0.5, 1.5)


def dedupe_events(events: DataFrame) -> DataFrame:
    """Keep the earliest record per event key; drop only exact duplicates if the key is incomplete."""
    has_event_key = (
        has_listener() & F.isnotnull("session_id") & F.isnotnull("item_in_session")
    )
    earliest_df = first_per_group(
        events.filter(has_event_key), EVENT_KEY, order_nulls_last("ts", *events.columns)
    )
    unkeyed_df = events.filter(~F.coalesce(has_event_key, F.lit(False))).distinct()
    return earliest_df.unionByName(unkeyed_df)


def find_sequence_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's ``item_in_session`` sequence, which indicate lost records."""
    event_keys = events.filter(has_listener()).select(*EVENT_KEY).dropna()
    item = F.col("item_in_session")
    lagged_df = with_lag(
        event_keys.distinct(),
        SESSION_KEY,
        int_div(item.cast("bigint"), POSITIONS_PER_BLOCK),
        [item],
        ["item_in_session"],
    )
    previous_item = F.col("previous.item_in_session")
    n_missing = item.cast("bigint") - previous_item - 1
    return lagged_df.filter(n_missing > 0).select(
        *SESSION_KEY,
        (previous_item + 1).alias("first_missing"),
        (item - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
    )


def untimed_events(events: DataFrame) -> DataFrame:
    """Count events with a missing or out-of-range timestamp, by page and problem type."""
    ts = F.col("ts")
    problem = F.when(ts.isNull(), "missing").otherwise("out_of_range")
    return (
        events.filter(ts.isNull() | ~has_valid_ts())
        .groupBy("page", problem.alias("problem"))
        .agg(
            F.count("*").alias("n_events"),
            F.min(ts).alias("min_ts"),
            F.max(ts).alias("max_ts"),
        )
    )


def detect_volume_anomalies(events: DataFrame) -> DataFrame:
    """Compute daily volume and error rate, flagging volumes far from the trailing 7-day median.

    Events without a valid timestamp are excluded; see ``untimed_events``.
    """
    daily_df = (
        events.filter(has_valid_ts())
        .groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("n"), F.count_if(is_error()).alias("n_errors"))
    )
    exploded_df = daily_df.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS)))
    )
    is_current_day = F.col("age") == 0
    lower_bound, upper_bound = (
        factor * F.col("baseline") for factor in NORMAL_VOLUME_RATIO_RANGE
    )
    return (
        exploded_df.groupBy(F.date_add("day", F.col("age")).alias("event_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("n"))).alias("n_events"),
            F.max(F.when(is_current_day, F.col("n_errors") / F.col("n"))).alias(
                "error_rate"
            ),
            F.median(F.when(~is_current_day, F.col("n"))).alias("baseline"),
        )
        .filter(F.col("n_events").isNotNull())
        .withColumn(
            "is_anomaly",
            F.coalesce(
                ~F.col("n_events").between(lower_bound, upper_bound), F.lit(False)
            ),
        )
    )
