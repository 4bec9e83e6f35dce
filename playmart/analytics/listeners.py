"""Listener activity, retention and conversion reports.

Each report first reduces the event log to one row per user and day, week or funnel step. Per-user
window partitions are therefore bounded by the date range, even for a heavily skewed account that
produces a third of all events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import (
    FREE,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_paid,
    is_play,
    filter_listener_events,
    filter_listener_plays,
)
from playmart.functions.times import SECOND_MS, DAYS_PER_WEEK, utc_date, week_start
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import exact_median
from playmart.operators.rows import union_all
from playmart.scratch import materialize

MONTH_DAYS = 28


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``day``) pairs with at least one play."""
    return (
        filter_listener_plays(events)
        .select("user_id", utc_date(F.col("ts")).alias("day"))
        .distinct()
    )


def active_users_rolling(events: DataFrame) -> DataFrame:
    """Return exact daily, weekly and monthly active listener counts for each date with a play.

    Each active day is expanded over the following dates, stopping before the user's next active
    day. Each user then appears at most once per date, so no distinct count is needed.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = F.date_diff(F.lead("day").over(user_window), "day")
    activity_spans = active_days(events).select(
        "day",
        F.least(days_until_next, F.lit(MONTH_DAYS)).alias("span"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    days_since_active = F.col("age")
    daily_counts = (
        activity_spans.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
        )
        .groupBy(F.date_add("day", days_since_active).alias("play_date"))
        .agg(
            F.count_if(days_since_active == 0).alias("users_1d"),
            F.count_if(days_since_active < DAYS_PER_WEEK).alias("users_7d"),
            F.count("*").alias("users_28d"),
            F.count_if((days_since_active == 0) & F.col("is_first")).alias("new_users"),
        )
    )
    stickiness = F.col("users_1d") / F.col("users_28d")
    return daily_counts.filter(F.col("users_1d") > 0).withColumn(
        "stickiness", stickiness
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of listeners grouped by the week of their first play."""
    week = week_start(utc_date(F.col("ts")))
    active_weeks = (
        filter_listener_plays(events).select("user_id", week.alias("week")).distinct()
    )
    week_offset = (F.date_diff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_no"))
        .agg(F.count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Return each listener's active day count, streak count and longest streak.

    A streak is a run of consecutive active days. Ties for the longest go to the earliest streak.
    """
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        active_days(events)
        .withColumn("streak", F.date_sub("day", row_num))
        .groupBy("user_id", "streak")
        .agg(F.count("*").cast("int").alias("days"), F.min("day").alias("start"))
    )
    longest_start = F.min(F.struct(-F.col("days"), "start"))["start"]
    return streaks.groupBy("user_id").agg(
        F.sum("days").cast("int").alias("active_days"),
        F.count("*").cast("int").alias("n_streaks"),
        F.max("days").alias("longest_days"),
        longest_start.alias("longest_start"),
        F.date_add(longest_start, F.max("days") - 1).alias("longest_end"),
    )


def compute_funnel(events: DataFrame, steps: list[Column]) -> DataFrame:
    """Return the listener count, conversion rate and median time to convert for each funnel step.

    A step is reached at the user's earliest matching event strictly after the previous step.
    """
    listener_events = filter_listener_events(events).withColumnRenamed("ts", "at")
    first_ts = F.min("at")
    step_df = (
        listener_events.filter(steps[0])
        .groupBy("user_id")
        .agg(first_ts.alias("since"), F.lit(None).cast("bigint").alias("wait_ms"))
    )
    step_dfs = [materialize(step_df)]
    for condition in steps[1:]:
        step_df = (
            join_skewed(
                listener_events.filter(condition),
                step_dfs[-1].select("user_id", "since"),
                "user_id",
            )
            .filter(F.col("at") > F.col("since"))
            .groupBy("user_id")
            .agg(first_ts.alias("since"), (first_ts - F.min("since")).alias("wait_ms"))
        )
        step_dfs.append(materialize(step_df))
    completed_steps = union_all(
        df.select(F.lit(step).alias("step"), "wait_ms")
        for step, df in enumerate(step_dfs, 1)
    )
    count_exprs = [
        F.count_if(F.col("step") == step) for step in range(1, len(steps) + 1)
    ]
    step_totals = completed_steps.agg(F.array(*count_exprs).alias("counts")).select(
        F.posexplode("counts").alias("index", "n_users"), "counts"
    )
    return (
        step_totals.withColumn("step", F.col("index") + 1)
        .join(exact_median(completed_steps, "step", "wait_ms"), "step", "left")
        .select(
            "step",
            "n_users",
            F.try_divide("n_users", F.get("counts", F.col("index") - 1)).alias(
                "conversion"
            ),
            (F.col("median") / SECOND_MS).alias("median_seconds"),
        )
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the upgrade funnel: free play, upgrade page, upgrade submission, paid play."""
    return compute_funnel(
        events,
        [
            is_play() & (F.col("level") == FREE),
            F.col("page") == UPGRADE_PAGE,
            F.col("page") == SUBMIT_UPGRADE_PAGE,
            is_play() & is_paid(),
        ],
    )
