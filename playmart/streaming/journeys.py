"""Streaming sessionization and upgrade attribution over listener events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import (
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    filter_listener_events,
)
from playmart.functions.numbers import floor_div
from playmart.functions.times import MINUTE_MS, epoch_week
from playmart.incremental.deliveries import (
    get_event_days,
    event_day_filter,
    day_overlap_filter,
)
from playmart.operators.joins import join_skewed
from playmart.scratch import ScratchSpace
from playmart.streaming import runner
from playmart.tables import Partition, TableSpec, Warehouse

VISIT_GAP_MS = 30 * MINUTE_MS
ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

VISITS = TableSpec(
    "visits",
    {
        "user_id": "string",
        "start_ts": "bigint",
        "end_ts": "bigint",
        "n_events": "bigint",
        "n_plays": "bigint",
    },
    key=("user_id", "start_ts"),
    partitions=(Partition.by_week("end_ts"),),
)
VISIT_CHANGES = TableSpec("visit_changes", {**VISITS.types, "is_absorbed": "boolean"})
UPGRADE_EVENTS = TableSpec(
    "upgrade_events",
    {"user_id": "string", "ts": "bigint", "is_view": "boolean"},
    order_by=("ts", "user_id"),
)
UPGRADE_ATTRIBUTIONS = TableSpec(
    "upgrade_attributions",
    {
        "user_id": "string",
        "submit_ts": "bigint",
        "n_views": "bigint",
        "first_view_ts": "bigint",
        "last_view_ts": "bigint",
    },
    key=("user_id", "submit_ts"),
    partitions=(Partition.by_week("submit_ts"),),
)


def build_partial_visits(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial visit per listener and 30-minute bucket.

    No gap within a bucket can exceed the inactivity gap.
    """
    return (
        filter_listener_events(events)
        .groupBy("user_id", floor_div(F.col("ts"), VISIT_GAP_MS))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("n_events"),
            F.count_if(is_play()).alias("n_plays"),
        )
        .select(*VISITS.columns)
    )


def visit_changes(partial_visits: DataFrame, existing_visits: DataFrame) -> DataFrame:
    """Return the visits created or extended by ``partial_visits``, plus the ones they replace.

    Replaced ``existing_visits`` are flagged with ``is_absorbed``. Intervals that overlap or are at
    most ``VISIT_GAP_MS`` apart are merged into one visit. A listener has at most two partial visits
    per hour, so window partitions stay small even for very active accounts.
    """
    intervals = partial_visits.withColumn("is_absorbed", F.lit(False)).unionByName(
        existing_visits.withColumn("is_absorbed", F.lit(True))
    )
    user_window = Window.partitionBy("user_id").orderBy(
        "start_ts", "end_ts", "is_absorbed"
    )
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visit_window = Window.partitionBy("user_id", "visit")
    changed = (
        intervals.withColumn(
            "opens", F.col("start_ts") - prev_max_end_ts > VISIT_GAP_MS
        )
        .withColumn("visit", F.count_if("opens").over(user_window))
        .withColumn("has_news", ~F.min("is_absorbed").over(visit_window))
        .filter("has_news")
    )
    merged = changed.groupBy("user_id", "visit").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_plays").alias("n_plays"),
        F.lit(False).alias("is_absorbed"),
    )
    columns = VISIT_CHANGES.columns
    return merged.select(*columns).unionByName(
        changed.filter("is_absorbed").select(*columns)
    )


def find_adjacent_visits(
    existing_visits: DataFrame, partial_visits: DataFrame
) -> DataFrame:
    """Return the ``existing_visits`` that ``partial_visits`` may extend.

    Candidates belong to the same listeners and fall on or next to the same days. Each run of
    consecutive days is filtered as a separate range, so one very old event does not force a scan of
    everything after it. The weeks in between are skipped using file statistics.
    """
    days = get_event_days(partial_visits.select(F.col("start_ts").alias("ts")))
    first_week = partial_visits.agg(
        epoch_week(F.min("start_ts") - VISIT_GAP_MS)
    ).first()[0]
    candidates = existing_visits.filter(F.col("week") >= first_week).filter(
        day_overlap_filter(days, F.col("start_ts"), F.col("end_ts"), VISIT_GAP_MS)
    )
    user_ids = partial_visits.select("user_id").distinct()
    return candidates.join(user_ids, "user_id", "left_semi").select(*VISITS.columns)


def upsert_visits(warehouse: Warehouse, events: DataFrame, load_id: str) -> None:
    """Merge a micro-batch into the visits table, rewriting only the affected weekly partitions.

    Counts are additive, so a replayed batch must not be merged twice. The change set is therefore
    computed once and persisted; applying it is idempotent.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        partial_visits = scratch.store(build_partial_visits(events))
        adjacent_visits = find_adjacent_visits(warehouse.scan(VISITS), partial_visits)
        warehouse.append(
            VISIT_CHANGES, visit_changes(partial_visits, adjacent_visits), load_id
        )
    changes = warehouse.read_load(VISIT_CHANGES, load_id)
    warehouse.upsert(
        VISITS, changes.filter("NOT is_absorbed"), removed=changes.filter("is_absorbed")
    )


def user_visits(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that sessionizes events by inactivity. A late event may merge two visits."""
    warehouse.create(VISITS)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        upsert_visits(warehouse, batch, load_id)

    return runner.start(warehouse, [VISITS], events, write_batch, interval)


def assign_time_buckets(upgrade_events: DataFrame) -> DataFrame:
    """Assign each event to a 30-minute bucket (``frame``), copying each view into the next bucket.

    Each bucket then contains every view that can be attributed to one of its submissions.
    """
    bucket = floor_div(F.col("ts"), ATTRIBUTION_WINDOW_MS)
    last_bucket = bucket + F.col("is_view").cast("int")
    return upgrade_events.withColumn(
        "frame", F.explode(F.sequence(bucket, last_bucket))
    )


def attribute_views(events: DataFrame) -> DataFrame:
    """Count the views in the 30 minutes up to each submission.

    ``events`` must be deduplicated output of ``assign_time_buckets``. Joining submissions to views
    would be quadratic for a very active account. Instead, each submission emits a marker at both
    ends of its attribution window, and the running view counts at the two markers are subtracted.
    """
    start_kind, view_kind, end_kind = 0, 1, 2
    ts = F.col("ts")
    null_ts = F.lit(None).cast("bigint")
    marker_type = "struct<at: bigint, kind: int, view_ts: bigint>"
    markers = F.when(
        F.col("is_view"), F.array(F.struct(ts, F.lit(view_kind), ts).cast(marker_type))
    ).otherwise(
        F.array(
            F.struct(ts - ATTRIBUTION_WINDOW_MS, F.lit(start_kind), null_ts).cast(
                marker_type
            ),
            F.struct(ts, F.lit(end_kind), null_ts).cast(marker_type),
        )
    )
    bucket_window = Window.partitionBy("user_id", "frame")
    asc_window = bucket_window.orderBy("at", "kind")
    desc_window = bucket_window.orderBy(F.desc("at"), F.desc("kind"))
    n_views = F.max("views_so_far") - F.min("views_so_far")
    return (
        events.select("user_id", "frame", "ts", F.inline(markers))
        .withColumns(
            {
                "views_so_far": F.count("view_ts").over(asc_window),
                "last_view": F.max("view_ts").over(asc_window),
                "next_view": F.min("view_ts").over(desc_window),
            }
        )
        .filter(F.col("kind") != view_kind)
        .groupBy("user_id", ts.alias("submit_ts"))
        .agg(
            n_views.alias("n_views"),
            F.when(n_views > 0, F.min("next_view")).alias("first_view_ts"),
            F.when(n_views > 0, F.max("last_view")).alias("last_view_ts"),
        )
    )


def upgrade_attribution(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that attributes upgrades to upgrade page views, regardless of arrival order."""
    warehouse.create(UPGRADE_EVENTS, UPGRADE_ATTRIBUTIONS)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        warehouse.merge_loads(UPGRADE_EVENTS, keep=load_id)
        warehouse.append(UPGRADE_EVENTS, batch.distinct(), load_id)
        new_events = warehouse.read_load(UPGRADE_EVENTS, load_id)
        candidates = warehouse.read(UPGRADE_EVENTS).filter(
            event_day_filter(get_event_days(new_events), 2 * ATTRIBUTION_WINDOW_MS)
        )
        affected_keys = (
            assign_time_buckets(new_events).select("user_id", "frame").distinct()
        )
        affected_events = join_skewed(
            assign_time_buckets(candidates),
            affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        warehouse.upsert(
            UPGRADE_ATTRIBUTIONS, attribute_views(affected_events.distinct())
        )

    stream = (
        filter_listener_events(events)
        .filter(F.col("page").isin(UPGRADE_PAGE, SUBMIT_UPGRADE_PAGE))
        .select("user_id", "ts", (F.col("page") == UPGRADE_PAGE).alias("is_view"))
    )
    return runner.start(warehouse, [UPGRADE_EVENTS], stream, write_batch, interval)
