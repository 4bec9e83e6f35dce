"""Streaming aggregations: hourly activity, current user state and trending songs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import (
    TRACK_KEY,
    has_track,
    is_error,
    is_play,
    has_valid_ts,
    filter_listener_events,
    play_seconds,
    filter_plays,
)
from playmart.functions.numbers import floor_div, is_in_integers
from playmart.functions.times import HOUR_MS, period_start
from playmart.operators.rows import top_n_per_group
from playmart.scratch import ScratchSpace
from playmart.streaming import runner
from playmart.tables import (
    BY_REVISION,
    Partition,
    TableSpec,
    Warehouse,
    distinct_values,
)

SLIDE_MS = 6 * HOUR_MS
SLIDES_PER_WINDOW = 4
TRENDING_TOP_N = 5

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "level": "string",
        "n_events": "bigint",
        "n_plays": "bigint",
        "n_errors": "bigint",
        "play_seconds": "double",
    },
    key=("hour_start", "level"),
    partitions=(Partition.by_month("hour_start"),),
)
LIVE_USERS = TableSpec(
    "live_users",
    {
        "user_id": "string",
        "level": "string",
        "location": "string",
        "first_ts": "bigint",
        "last_ts": "bigint",
        "n_events": "bigint",
        "n_plays": "bigint",
    },
    key=("user_id",),
    partitions=(BY_REVISION,),
)
SLIDE_PLAYS = TableSpec(
    "slide_plays",
    {"slide": "bigint", "artist": "string", "song": "string", "n_plays": "bigint"},
    order_by=("slide", *TRACK_KEY),
)
UNTIMED_ACTIVITY = TableSpec(
    "untimed_activity",
    {
        name: dtype
        for name, dtype in HOURLY_ACTIVITY.types.items()
        if name != "hour_start"
    },
    key=("level",),
    partitions=(BY_REVISION,),
)
TRENDING_SONGS = TableSpec(
    "trending_songs",
    {
        "window_start": "timestamp_ntz",
        "rank": "int",
        "artist": "string",
        "song": "string",
        "n_plays": "bigint",
    },
    key=("window_start", "rank"),
    partitions=(Partition.by_month("window_start"),),
)


def hourly_activity(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates events, plays, errors and seconds played by hour and level.

    Events with a timestamp outside the years 1 to 9999 are counted in untimed_activity instead.
    """
    warehouse.create(HOURLY_ACTIVITY, UNTIMED_ACTIVITY)
    hour_start = F.when(has_valid_ts(), period_start(F.col("ts"), HOUR_MS))
    counts = (
        events.filter(F.col("ts").isNotNull())
        .groupBy(hour_start.alias("hour_start"), "level")
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
            F.count_if(is_error()).alias("n_errors"),
            play_seconds().alias("play_seconds"),
        )
    )

    def write_batch(updates: DataFrame, load_id: str) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            updates = scratch.store(updates)
            warehouse.upsert(HOURLY_ACTIVITY, updates.filter("hour_start IS NOT NULL"))
            if not (
                invalid_ts_counts := updates.filter("hour_start IS NULL")
            ).isEmpty():
                warehouse.upsert(UNTIMED_ACTIVITY, invalid_ts_counts)

    return runner.start(
        warehouse, [HOURLY_ACTIVITY], counts, write_batch, interval, "update"
    )


def current_users(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each listener's latest level, location and running counts.

    Update mode emits the full row for each changed key, so the upsert is idempotent on replay.
    """
    warehouse.create(LIVE_USERS)
    latest = F.max(F.struct("ts", "level", "location"))
    users = (
        filter_listener_events(events)
        .groupBy("user_id")
        .agg(
            latest["level"].alias("level"),
            latest["location"].alias("location"),
            F.min("ts").alias("first_ts"),
            latest["ts"].alias("last_ts"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
        )
    )

    def write_batch(updates: DataFrame, load_id: str) -> None:
        warehouse.upsert(LIVE_USERS, updates)

    return runner.start(warehouse, [LIVE_USERS], users, write_batch, interval, "update")


def trending_songs(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that ranks the top five songs per 24-hour window, sliding by six hours.

    Each micro-batch appends its play counts per song and six-hour slide. The windows containing
    those slides are then re-ranked from all their stored counts. Plays with a timestamp outside the
    years 1 to 9999 are counted under a null slide, which belongs to no window.
    """
    warehouse.create(SLIDE_PLAYS, TRENDING_SONGS)
    offsets = range(SLIDES_PER_WINDOW)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        counts = batch.groupBy("slide", *TRACK_KEY).agg(F.count("*").alias("n_plays"))
        warehouse.merge_loads(SLIDE_PLAYS, keep=load_id)
        warehouse.append(SLIDE_PLAYS, counts, load_id)
        new_counts = warehouse.read_load(SLIDE_PLAYS, load_id)
        affected_slides = distinct_values(new_counts.dropna(subset="slide"), "slide")
        windows = {slide - offset for slide in affected_slides for offset in offsets}
        slides = {window + offset for window in windows for offset in offsets}
        totals = (
            warehouse.read(SLIDE_PLAYS)
            .filter(is_in_integers("slide", slides))
            .withColumn(
                "window",
                F.explode(F.array(*(F.col("slide") - offset for offset in offsets))),
            )
            .filter(is_in_integers("window", windows))
            .groupBy("window", *TRACK_KEY)
            .agg(F.sum("n_plays").alias("n_plays"))
        )
        top_songs = top_n_per_group(
            totals, ["window"], [F.desc("n_plays"), *TRACK_KEY], TRENDING_TOP_N
        )
        window_start = period_start(F.col("window") * SLIDE_MS, SLIDE_MS)
        warehouse.upsert(
            TRENDING_SONGS, top_songs.withColumn("window_start", window_start)
        )

    plays = filter_plays(events).filter(F.col("ts").isNotNull() & has_track())
    slide = F.when(has_valid_ts(), floor_div(F.col("ts"), SLIDE_MS))
    stream = plays.select(slide.alias("slide"), *TRACK_KEY)
    return runner.start(warehouse, [SLIDE_PLAYS], stream, write_batch, interval)
