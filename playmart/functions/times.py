"""Conversions from epoch milliseconds to UTC timestamps, dates and calendar fields.

Only integer arithmetic and ``timestamp_ntz`` are used, so the session time zone has no effect.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div, int_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
DAYS_PER_WEEK = 7


def to_epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def midnight_ms(day: date) -> int:
    """Return the start of ``day`` in epoch milliseconds."""
    return to_epoch_day(day) * DAY_MS


MIN_EPOCH_MS = midnight_ms(date.min)
MAX_EPOCH_MS = midnight_ms(date.max) + DAY_MS - 1


def is_valid_epoch_ms(millis: Column) -> Column:
    """Return whether ``millis`` falls in years 1 to 9999. Other values are treated as missing."""
    return millis.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal; ``F.lit`` would apply the local time zone."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def millis_to_seconds(millis: Column) -> Column:
    """Convert milliseconds to seconds, truncating toward zero: -1999 gives -1."""
    return int_div(millis, SECOND_MS)


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds * F.expr(
        "INTERVAL '1' SECOND"
    )


def start_time(millis: Column) -> Column:
    """Return the star schema's ``start_time`` key: the event time truncated to the second."""
    return F.when(
        is_valid_epoch_ms(millis), seconds_to_timestamp(millis_to_seconds(millis))
    )


def period_start(millis: Column, period_ms: int) -> Column:
    """Round ``millis`` down to a multiple of ``period_ms`` and return it as a timestamp."""
    return seconds_to_timestamp(floor_div(millis, period_ms) * (period_ms // SECOND_MS))


def utc_epoch_day(millis: Column) -> Column:
    """Return the number of days from 1970-01-01 to the UTC date of ``millis``."""
    return F.when(is_valid_epoch_ms(millis), floor_div(millis, DAY_MS).cast("int"))


def utc_date(millis: Column) -> Column:
    """Return the UTC date of ``millis``."""
    return F.date_from_unix_date(utc_epoch_day(millis))


def epoch_week(millis: Column) -> Column:
    """Return the whole weeks from the epoch to ``millis``, even for out-of-range values."""
    return int_div(millis, DAYS_PER_WEEK * DAY_MS)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (Sunday is 0)."""
    fields = {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": F.dayofweek(timestamp) - 1,
    }
    return {name: field.cast("smallint") for name, field in fields.items()}
