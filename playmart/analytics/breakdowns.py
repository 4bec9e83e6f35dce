"""Listening metrics by calendar period, audience segment and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.analytics.measures import count_facts_by, count_facts_where, total_facts
from playmart.functions.events import (
    SESSION_KEY,
    count_listeners,
    has_listener,
    is_paid,
    filter_plays,
)
from playmart.functions.text import platform
from playmart.operators.joins import join_skewed
from playmart.plans.star import with_calendar_fields


def plays_by_weekday_hour(facts: DataFrame) -> DataFrame:
    """Count facts and listeners for each of the 168 hours of the week."""
    hourly_counts = (
        with_calendar_fields(facts)
        .groupBy("weekday", "hour")
        .agg(
            total_facts(),
            count_facts_where(is_paid()).alias("n_paid"),
            count_listeners().alias("n_users"),
        )
    )
    return hourly_counts.withColumn(
        "share", F.col("n_facts") / F.sum("n_facts").over(Window.partitionBy())
    )


def plays_calendar_rollup(facts: DataFrame) -> DataFrame:
    """Count facts, listeners and songs by day, month, year and overall. Distinct counts are exact.

    Facts are pre-aggregated to one row per (day, user) and one per (day, song), so the rollup
    expands those rows instead of the raw facts.
    """
    date_cols = ["year", "month", "day"]
    daily_counts = (
        with_calendar_fields(facts)
        .groupingSets(
            [[*date_cols, "user_id"], [*date_cols, "song_id"]],
            *date_cols,
            "user_id",
            "song_id",
        )
        .agg(total_facts(), F.grouping("song_id").alias("by_user"))
    )
    is_user_row = F.col("by_user") == 1
    grain = (
        F.when(F.col("day").isNotNull(), "day")
        .when(F.col("month").isNotNull(), "month")
        .when(F.col("year").isNotNull(), "year")
        .otherwise("total")
    )
    return (
        daily_counts.rollup(*date_cols)
        .agg(
            count_facts_where(is_user_row).alias("n_facts"),
            count_facts_where(F.col("song_id").isNotNull()).alias("n_matched"),
            count_listeners().alias("n_users"),
            F.count_distinct("song_id").alias("n_songs"),
        )
        .select(
            grain.alias("grain"),
            *date_cols,
            "n_facts",
            "n_matched",
            "n_users",
            "n_songs",
        )
    )


def plays_by_level_gender(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Count facts and users by level and gender, with all subtotals.

    Each user is counted under a single gender.
    """
    user_genders = users.select("user_id", "gender").distinct().groupBy("user_id")
    user_genders = user_genders.agg(F.min("gender").alias("gender"))
    cube = (
        join_skewed(
            count_facts_by(facts, "user_id", "level"), user_genders, "user_id", "left"
        )
        .cube("level", "gender")
        .agg(
            (F.grouping("level") == 1).alias("all_levels"),
            (F.grouping("gender") == 1).alias("all_genders"),
            total_facts(),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    return cube.select(
        "all_levels",
        "all_genders",
        "level",
        "gender",
        "n_facts",
        "n_users",
        (F.col("n_facts") / F.col("n_users")).alias("facts_per_user"),
    )


def plays_by_platform(events: DataFrame) -> DataFrame:
    """Return plays, listeners, sessions and paid share per platform, parsed from the user agent."""
    session_counts = (
        filter_plays(events)
        .groupBy("user_agent", *SESSION_KEY)
        .agg(F.count("*").alias("n_plays"), F.count_if(is_paid()).alias("n_paid"))
    )
    listener_id = F.when(has_listener(), F.col("user_id"))
    return session_counts.groupBy(platform(F.col("user_agent")).alias("platform")).agg(
        F.sum("n_plays").alias("n_plays"),
        count_listeners().alias("n_users"),
        F.count_distinct(listener_id, "session_id").alias("n_sessions"),
        (F.sum("n_paid") / F.sum("n_plays")).alias("paid_share"),
    )
