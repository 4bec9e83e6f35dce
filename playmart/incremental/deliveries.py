"""Date range filters for deduplicating a delivery against only the history it can overlap."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import (
    DAY_MS,
    MIN_EPOCH_MS,
    MAX_EPOCH_MS,
    start_time,
    utc_epoch_day,
)
from playmart.operators.sieve import except_distinct_prefiltered
from playmart.tables import distinct_values

MAX_RANGES = 32


def get_event_days(events: DataFrame) -> list[int | None]:
    """Return the distinct UTC epoch days in ``events``, with None for null or invalid timestamps."""
    return distinct_values(
        events.select(utc_epoch_day(F.col("ts")).alias("day")), "day"
    )


def event_day_filter(days: Iterable[int | None], margin_ms: int = 0) -> Column:
    """Build a predicate for events that may fall on, or within ``margin_ms`` of, one of ``days``.

    The predicate uses ranges on ``ts`` to enable data skipping. If there are too many ranges, the
    closest ones are merged, which can add false positives but never drops a matching row.
    """
    days = set(days)
    ts = F.col("ts")
    conditions = [
        ts.between(first * DAY_MS - margin_ms, (last + 1) * DAY_MS - 1 + margin_ms)
        for first, last in build_day_ranges(days - {None})
    ]
    if None in days:
        conditions.append(
            ts.isNull()
            | (ts < MIN_EPOCH_MS + margin_ms)
            | (ts > MAX_EPOCH_MS - margin_ms)
        )
    return reduce(or_, conditions, F.lit(False))


def day_overlap_filter(
    days: Iterable[int | None], start: Column, end: Column, margin_ms: int = 0
) -> Column:
    """Like ``event_day_filter``, but match time intervals that overlap any of ``days``."""
    days = set(days)
    conditions = [
        (end >= first * DAY_MS - margin_ms)
        & (start <= (last + 1) * DAY_MS - 1 + margin_ms)
        for first, last in build_day_ranges(days - {None})
    ]
    if None in days:
        conditions.append(
            (start < MIN_EPOCH_MS + margin_ms) | (end > MAX_EPOCH_MS - margin_ms)
        )
    return reduce(or_, conditions, F.lit(False))


def start_time_day_filter(days: Iterable[int | None]) -> Column:
    """Like ``event_day_filter``, but filter on the star schema's ``start_time`` column."""
    conditions = (
        F.col("start_time").between(
            start_time(F.lit(max(first * DAY_MS, MIN_EPOCH_MS))),
            start_time(F.lit(min((last + 1) * DAY_MS, MAX_EPOCH_MS))),
        )
        for first, last in build_day_ranges(set(days) - {None})
    )
    return reduce(or_, conditions, F.lit(False))


def get_new_events(delivery: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct records of ``delivery`` that are not in ``history``, regardless of age.

    Duplicates share a timestamp, so the history scan is pruned to the days in the delivery.
    """
    return except_distinct_prefiltered(
        delivery, history.filter(event_day_filter(get_event_days(delivery)))
    )


def build_day_ranges(epoch_days: Iterable[int]) -> list[tuple[int, int]]:
    """Group consecutive days into inclusive ranges, merging the closest if there are too many."""
    return coalesce_ranges((day, day) for day in epoch_days)


def coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most ``MAX_RANGES``, closing the smallest gaps first."""
    merged: list[list[int]] = []
    for first, last in sorted(ranges):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    indices_by_gap_desc = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    splits = [0, *sorted(indices_by_gap_desc[: MAX_RANGES - 1]), len(merged)]
    return [
        (merged[start][0], merged[end - 1][1])
        for start, end in zip(splits, splits[1:])
        if start < end
    ]
