"""Dashboard summary table of plays, listeners and play seconds per day and level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    count_listeners,
    has_valid_ts,
    play_seconds,
    filter_plays,
)
from playmart.functions.times import utc_date, utc_epoch_day
from playmart.incremental.deliveries import get_event_days, event_day_filter
from playmart.operators.joins import flag_new_rows
from playmart.scratch import materialize
from playmart.tables import Partition, TableSpec, Warehouse

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    {
        "play_date": "date",
        "level": "string",
        "n_plays": "bigint",
        "n_users": "bigint",
        "play_seconds": "double",
    },
    key=("play_date", "level"),
    partitions=(Partition.by_column("play_date", "date"),),
)


def refresh_daily_summary(
    warehouse: Warehouse, delivery: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Recompute the date partitions affected by ``delivery``, including events from ``history``.

    Distinct user counts are not additive, so each affected date is fully recomputed; other dates
    are neither read nor written. Redelivered records are counted once. Returns the ``play_date``
    and ``level`` of the groups with new plays.
    """
    incoming_plays = filter_plays(delivery).filter(has_valid_ts())
    if history is None:
        existing_plays = incoming_plays.filter(F.lit(False))
    else:
        days = get_event_days(incoming_plays)
        existing_plays = (
            filter_plays(history)
            .filter(event_day_filter(days))
            .filter(utc_epoch_day(F.col("ts")).isin(days))
        )
    summary = materialize(
        flag_new_rows(incoming_plays, existing_plays, "is_new")
        .groupBy(utc_date(F.col("ts")).alias("play_date"), "level")
        .agg(
            F.count("*").alias("n_plays"),
            count_listeners().alias("n_users"),
            play_seconds().alias("play_seconds"),
            F.max("is_new").alias("changed"),
        )
    )
    warehouse.replace_folders(DAILY_SUMMARY, summary)
    return summary.filter("changed").select(*DAILY_SUMMARY.key)
