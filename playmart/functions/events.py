"""Predicates, aggregates and filters for activity log events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import sum_or_zero
from playmart.functions.text import is_nonempty
from playmart.functions.times import is_valid_epoch_ms

# Values of the log's page and level columns.
PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
FREE = "free"
PAID = "paid"

SESSION_KEY = ("user_id", "session_id")
EVENT_KEY = (*SESSION_KEY, "item_in_session")
TRACK_KEY = ("artist", "song")


def is_play() -> Column:
    """Return whether the event is a song play."""
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    """Return whether the user was on the paid level at event time."""
    return F.col("level") == PAID


def is_error() -> Column:
    """Return whether the request has an HTTP error status."""
    return F.col("status") >= 400


def has_valid_ts() -> Column:
    """Return whether the event timestamp is within the supported range."""
    return is_valid_epoch_ms(F.col("ts"))


def has_listener() -> Column:
    """Return whether the user was logged in. Anonymous events have a null or empty user id."""
    return is_nonempty(F.col("user_id"))


def has_track() -> Column:
    """Return whether both the artist and the song title are non-null."""
    return F.col("artist").isNotNull() & F.col("song").isNotNull()


def count_listeners() -> Column:
    """Return an aggregate that counts distinct logged-in users."""
    return F.count_distinct(F.when(has_listener(), F.col("user_id")))


def play_seconds() -> Column:
    """Return an aggregate that sums the duration of the songs played, in seconds."""
    return sum_or_zero(F.when(is_play(), F.col("length").cast("double")))


def filter_plays(events: DataFrame) -> DataFrame:
    """Filter to song play events."""
    return events.filter(is_play())


def filter_listener_events(events: DataFrame) -> DataFrame:
    """Filter to events of any page type with a non-null timestamp and a logged-in user."""
    return events.filter(F.col("ts").isNotNull() & has_listener())


def filter_listener_plays(events: DataFrame) -> DataFrame:
    """Filter to plays with a valid timestamp and a logged-in user."""
    return events.filter(is_play() & has_valid_ts() & has_listener())
