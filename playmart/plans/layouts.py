"""Queries that take advantage of the star schema's physical table layouts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import calendar_fields, timestamp_literal
from playmart.operators.joins import join_skewed
from playmart.tables import Partition, Warehouse
from playmart.tables.schema import FACT_COLUMNS, SONGPLAYS
from playmart.tables.spec import LOAD_ID_PARTITION

BY_PLAY_DATE = Partition("play_date", "date", lambda: F.col("start_time").cast("date"))

SONGPLAYS_BY_TIME = replace(
    SONGPLAYS,
    name="songplays_by_time",
    order_by=("start_time",),
    partitions=(BY_PLAY_DATE, LOAD_ID_PARTITION),
)


def read_period(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Read the facts in ``[start, end)``, using partition pruning to skip other dates."""
    start_time = F.col("start_time")
    return (
        warehouse.scan(SONGPLAYS_BY_TIME)
        .filter(F.col(BY_PLAY_DATE.name).between(start.date(), end.date()))
        .filter(
            (start_time >= timestamp_literal(start))
            & (start_time < timestamp_literal(end))
        )
        .select(*FACT_COLUMNS)
    )


def summarize_listening_per_user(songplays: DataFrame) -> DataFrame:
    """Return each user's fact, song, artist and session counts, and first and last play times."""
    return songplays.groupBy("user_id").agg(
        F.count("*").alias("n_facts"),
        F.count_distinct("song_id").alias("n_songs"),
        F.count_distinct("artist_id").alias("n_artists"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def deduplicate_by_key(dimension: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep the minimum row for each key, comparing columns in table order with nulls last.

    Duplicates cannot change a minimum, so Spark skips the shuffle of a ``distinct`` just upstream.
    """
    value_cols = [name for name in dimension.columns if name not in key_cols]
    sort_key = F.struct(
        *(expr for name in value_cols for expr in (F.isnull(name), F.col(name)))
    )
    min_rows = dimension.groupBy(*key_cols).agg(F.min(sort_key).alias("_least"))
    return min_rows.select(*key_cols, "_least.*").select(*dimension.columns)


def denormalize(
    songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join the star schema into one wide table with exactly one row per fact.

    Dimension keys are not unique, so each dimension is deduplicated before the join. The time
    dimension is derived from its key and needs no join. Users are joined last, which co-locates
    each user's facts so that per-user reports can partially aggregate before their shuffle.

    A deduplicated dimension partitions evenly, so it is the build side of a shuffled hash join.
    The facts are streamed without sorting, so they never spill, however hot a song or user key is.
    """
    user_key = ["user_id", "level"]
    user_dim = deduplicate_by_key(users, user_key)
    song_dim = deduplicate_by_key(songs, ["song_id"]).select("song_id", "title", "year")
    artist_dim = deduplicate_by_key(artists, ["artist_id"]).select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
    )
    key_cols = ["start_time", "user_id", "level", "song_id", "artist_id"]
    joined = songplays.select(*key_cols)
    salt_cols = ["user_id", "start_time"]
    for dimension, join_key in (
        (song_dim, "song_id"),
        (artist_dim, "artist_id"),
        (user_dim, user_key),
    ):
        joined = join_skewed(
            joined, dimension.hint("shuffle_hash"), join_key, "left", salt_cols
        )
    calendar_cols = calendar_fields(F.col("start_time"))
    return joined.select(
        *key_cols,
        "first_name",
        "last_name",
        "gender",
        "title",
        "year",
        "artist_name",
        "artist_location",
        *(calendar_cols[name].alias(name) for name in ("hour", "weekday")),
    )
