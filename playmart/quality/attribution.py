"""Attribution of anonymous events to identified users in the same session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import has_listener
from playmart.functions.numbers import int_div
from playmart.functions.times import MINUTE_MS
from playmart.operators.joins import join_skewed

MAX_GAP_MS = 30 * MINUTE_MS
SESSION_TIME_KEY = ["session_id", "ts"]


def attribute_anonymous_events(
    events: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Attribute each anonymous event to the user of the nearest identified event in its session.

    ``resolved_user_id`` is that user, and ``gap_ms`` is the signed offset, positive if their event
    came later. Ties go to the later event, then the lowest id. Both are null if there is no match
    within ``max_gap_ms``, or if the event has no session id or timestamp. Duplicates are preserved.
    """
    if max_gap_ms <= 0:
        raise ValueError("reach_ms must be positive")
    anonymous_df = events.filter(~F.coalesce(has_listener(), F.lit(False))).select(
        "ts", "session_id", "item_in_session", "page"
    )
    anonymous_keys = anonymous_df.select(*SESSION_TIME_KEY).dropna().distinct()
    identified_df = (
        events.filter(has_listener())
        .dropna(subset=SESSION_TIME_KEY)
        .groupBy(*SESSION_TIME_KEY)
        .agg(F.min("user_id").alias("user_id"))
    )
    resolved_df = join_skewed(
        anonymous_df,
        _find_nearest_identified_events(anonymous_keys, identified_df, max_gap_ms),
        SESSION_TIME_KEY,
        "left",
    )
    return resolved_df.select(*anonymous_df.columns, "resolved_user_id", "gap_ms")


def _find_nearest_identified_events(
    anonymous_keys: DataFrame, identified_df: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Find the nearest identified event within ``max_gap_ms`` of each key, omitting unmatched keys.

    Sessions are split into blocks of ``max_gap_ms``, and each block's first and last identified
    events are copied to the adjacent blocks. This avoids a range join and limits a window partition
    to two rows per millisecond of one block, regardless of session size.
    """
    block = int_div(F.col("ts"), max_gap_ms).alias("block")
    identified_event = F.col("sighting")
    candidates = identified_df.select(
        "session_id", block, F.struct("ts", "user_id").alias("sighting")
    )
    boundary_structs = F.array(
        F.struct((F.col("block") - 1).alias("block"), F.col("first").alias("sighting")),
        F.struct((F.col("block") + 1).alias("block"), F.col("last").alias("sighting")),
    )
    boundary_candidates = (
        candidates.groupBy("session_id", "block")
        .agg(
            F.min(identified_event).alias("first"),
            F.max(identified_event).alias("last"),
        )
        .select("session_id", F.inline(boundary_structs))
    )
    timeline = (
        candidates.unionByName(boundary_candidates)
        .withColumn("ts", identified_event["ts"])
        .unionByName(
            anonymous_keys.select(*SESSION_TIME_KEY, block), allowMissingColumns=True
        )
    )
    block_window = Window.partitionBy("session_id", "block")
    neighbours_df = timeline.withColumns(
        {
            "before": F.max(identified_event).over(block_window.orderBy("ts")),
            "after": F.min(identified_event).over(block_window.orderBy(F.desc("ts"))),
        }
    ).filter(identified_event.isNull())
    before, after = F.col("before"), F.col("after")
    nearest = F.when(
        after.isNull() | (-_time_gap_ms(before) < _time_gap_ms(after)), before
    ).otherwise(after)
    return neighbours_df.select(
        *SESSION_TIME_KEY,
        nearest["user_id"].alias("resolved_user_id"),
        _time_gap_ms(nearest).alias("gap_ms"),
    ).filter(F.abs("gap_ms") <= max_gap_ms)


def _time_gap_ms(identified_event: Column) -> Column:
    return identified_event["ts"] - F.col("ts")
