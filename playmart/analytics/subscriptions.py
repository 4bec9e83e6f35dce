"""Reports on subscription changes, artist royalties and account sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import (
    SESSION_KEY,
    is_paid,
    has_valid_ts,
    filter_listener_events,
    filter_listener_plays,
)
from playmart.functions.numbers import int_div
from playmart.functions.times import HOUR_MS, utc_date
from playmart.matching.exact import with_nearest_match
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import with_running_total
from playmart.plans.star import PLAY_MATCH_COLUMNS
from playmart.scratch import materialize


def subscription_movements(periods: DataFrame) -> DataFrame:
    """Count daily new listeners, upgrades, downgrades and total payers from the level history.

    A listener counts as paying until they are next seen on the free level.
    """
    is_change = F.col("version") > 1
    daily_counts = periods.groupBy(utc_date(F.col("valid_from")).alias("day")).agg(
        F.count_if(~is_change & ~is_paid()).alias("n_new_free"),
        F.count_if(~is_change & is_paid()).alias("n_new_paid"),
        F.count_if(is_change & is_paid()).alias("n_upgrades"),
        F.count_if(is_change & ~is_paid()).alias("n_downgrades"),
    )
    net_gain = F.col("n_new_paid") + F.col("n_upgrades") - F.col("n_downgrades")
    return daily_counts.withColumn(
        "n_paying", F.sum(net_gain).over(Window.orderBy("day"))
    )


def royalty_shares(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each artist's monthly share of paid plays under the two common royalty models.

    ``pro_rata_share`` weights by plays, so one very active account can outweigh thousands of others.
    ``user_centric_share`` splits each listener's fee among the artists they played. Each play is
    attributed only to its nearest catalogue match, so that reissues are not paid twice.
    """
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month")
    paid_plays = (
        filter_listener_plays(events)
        .filter(is_paid())
        .select(month, "user_id", *PLAY_MATCH_COLUMNS)
    )
    user_artist_counts = materialize(
        with_nearest_match(paid_plays, catalogue)
        .filter(F.col("artist_id").isNotNull())
        .groupBy("month", "user_id", "artist_id")
        .agg(F.count("*").alias("n"))
    )
    user_totals = user_artist_counts.groupBy("month", "user_id").agg(
        F.sum("n").alias("n_user")
    )
    monthly_totals = user_totals.groupBy("month").agg(
        F.sum("n_user").alias("n_month"), F.count("*").alias("n_payers")
    )
    artist_totals = (
        join_skewed(user_artist_counts, user_totals, ["month", "user_id"])
        .groupBy("month", "artist_id")
        .agg(
            F.sum("n").alias("n_plays"),
            F.sum(F.col("n") / F.col("n_user")).alias("fees"),
        )
    )
    return join_skewed(artist_totals, monthly_totals, "month").select(
        "month",
        "artist_id",
        "n_plays",
        (F.col("n_plays") / F.col("n_month")).alias("pro_rata_share"),
        (F.col("fees") / F.col("n_payers")).alias("user_centric_share"),
    )


def shared_accounts(events: DataFrame) -> DataFrame:
    """Find accounts with concurrent sessions, with their peak count and when it first occurred.

    A session is open from its first event to its last, inclusive.
    """
    session_intervals = (
        filter_listener_events(events)
        .filter(has_valid_ts() & F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.min("ts").alias("opens"), (F.max("ts") + 1).alias("closes"))
    )
    boundaries = F.stack(F.lit(2), "opens", F.lit(1), "closes", F.lit(-1)).alias(
        "ts", "step"
    )
    session_deltas = materialize(
        session_intervals.select("user_id", boundaries)
        .groupBy("user_id", "ts")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("n_opened"),
        )
    )
    hour_bucket = int_div(F.col("ts"), HOUR_MS)
    peak = F.min(F.struct(-F.col("n_open"), "ts"))
    return (
        with_running_total(
            session_deltas, ["user_id"], hour_bucket, ["ts"], F.col("change"), "n_open"
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_opened").alias("n_sessions"),
            F.max("n_open").alias("peak_sessions"),
            peak["ts"].alias("peak_ts"),
        )
        .filter(F.col("peak_sessions") > 1)
    )
