"""Individual ETL steps, each run in isolation on a dataset folder.

Use these to inspect intermediate results when debugging a load.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.functions.events import EVENT_KEY, filter_plays
from playmart.matching.exact import join_by_name, duration_diff
from playmart.operators.joins import broadcast_join_if_small, join_skewed
from playmart.operators.keys import with_ordered_identity
from playmart.operators.rows import count_duplicates, repeat_rows
from playmart.plans import etl, layouts, staging, star
from playmart.sources import json_records
from playmart.sources.dataset import Dataset
from playmart.tables import Warehouse, stored
from playmart.tables.schema import (
    ARTISTS,
    CORE_TABLES,
    FACT_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
)

SONGS_PER_BUCKET = 2_000_000
SORTED_EVENTS = replace(
    STAGING_EVENTS, name="events_by_time", order_by=("ts", *EVENT_KEY)
)


def coerced_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log object's coerced numeric fields and the first column that fails to cast."""
    source = Dataset(spark, data_dir).delivery()
    parsed = staging.parse_log(source.log_records(spark), source.log_paths)
    numeric_cols = [
        f"row.{name}"
        for name, dtype in STAGING_EVENTS.types.items()
        if dtype != "string"
    ]
    json_objects = parsed.filter(
        F.col("verdict").isin(json_records.STATUS_VALID, json_records.STATUS_BAD_VALUE)
    )
    return json_objects.select("file_path", "line_no", *numeric_cols, "column_name")


def staged_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue to its staging table and read it back."""
    return stored(STAGING_SONGS, Dataset(spark, data_dir).songs)


def sizes_after_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts after creating all seven tables when staging is already populated."""
    warehouse = _create_staged_warehouse(Dataset(spark, data_dir))
    warehouse.create(*CORE_TABLES)
    return etl.count_table_rows(warehouse, CORE_TABLES)


def sizes_after_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging row counts after recreating staging_events and dropping a missing table."""
    warehouse = _create_staged_warehouse(Dataset(spark, data_dir))
    warehouse.drop(STAGING_EVENTS, SONGPLAYS)
    warehouse.create(STAGING_EVENTS)
    return etl.count_table_rows(warehouse, STAGING_TABLES)


def artists_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the artists dimension by column position from differently named source columns."""
    warehouse = Warehouse.temporary(spark)
    artists = (
        Dataset(spark, data_dir).songs.select(*star.ARTIST_COLUMNS.values()).distinct()
    )
    warehouse.append_by_position(ARTISTS, artists)
    return warehouse.read(ARTISTS)


def songplays_by_column_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table using an explicit list of eight columns; the ninth is generated."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    facts = star.build_songplays(dataset.events, dataset.songs)
    warehouse.append_by_position(SONGPLAYS, facts, FACT_COLUMNS)
    return warehouse.read(SONGPLAYS)


def numbered_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with deterministic surrogate keys assigned in time order."""
    dataset = Dataset(spark, data_dir)
    return with_ordered_identity(
        star.build_songplays(dataset.events, dataset.songs), "songplay_id"
    )


def songs_per_bucketed_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's song count and longest duration, using bucketing to avoid a shuffle."""
    catalogue = Dataset(spark, data_dir).songs
    n_buckets = max(
        spark.sparkContext.defaultParallelism, catalogue.count() // SONGS_PER_BUCKET
    )
    table = replace(SONGS, name="songs_by_artist", buckets=n_buckets)
    songs = stored(table, star.build_songs(catalogue))
    return songs.groupBy("artist_id").agg(
        F.count("*").alias("n_songs"), F.max("duration").alias("longest_duration")
    )


def events_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct events from a table whose files are range-partitioned by time."""
    return stored(SORTED_EVENTS, Dataset(spark, data_dir).events.distinct())


def songplays_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to its artist name, broadcasting the dimension if it is small enough."""
    dataset = Dataset(spark, data_dir)
    artists = layouts.deduplicate_by_key(
        star.build_artists(dataset.songs), ["artist_id"]
    )
    artist_names = stored(ARTISTS, artists).select("artist_id", "name")
    joined_df = broadcast_join_if_small(
        star.build_songplays(dataset.events, dataset.songs), artist_names, "artist_id"
    )
    return joined_df.select("start_time", "user_id", "artist_id", "name")


def artist_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's artist columns under the dimension's names, including duplicates."""
    return star.select_artist_columns(Dataset(spark, data_dir).songs)


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log events that are song plays."""
    return filter_plays(Dataset(spark, data_dir).events)


def event_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event times, truncated to seconds, used to build the time dimension."""
    return star.get_distinct_event_times(Dataset(spark, data_dir).events)


def name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to song ids on title and artist name, before the duration check."""
    dataset = Dataset(spark, data_dir)
    return join_by_name(filter_plays(dataset.events), dataset.songs).select(
        "ts", "user_id", "song", "song_id"
    )


def tolerance_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to catalogue rows on title, artist name and duration within the tolerance."""
    dataset = Dataset(spark, data_dir)
    matched_df = star.match_catalogue(
        filter_plays(dataset.events), star.build_catalogue_entries(dataset.songs)
    )
    expanded_df = repeat_rows(
        matched_df.fillna({"copies": 1}),
        "copies",
        star.estimate_max_duplicates(dataset.songs),
    )
    return expanded_df.select("ts", "user_id", "song", "length", "song_id", "duration")


def length_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (length, duration) pairs of name matches, with their difference."""
    dataset = Dataset(spark, data_dir)
    lengths = filter_plays(dataset.events).select("song", "artist", "length").distinct()
    durations = (
        dataset.songs.select(*star.CATALOGUE_MATCH_COLUMNS)
        .toDF(*star.NAME_JOIN_KEYS, "duration")
        .distinct()
    )
    pairs = join_skewed(lengths, durations, list(star.NAME_JOIN_KEYS))
    pairs = pairs.select("length", "duration").distinct()
    return pairs.withColumn("gap", duration_diff()).filter(F.col("gap").isNotNull())


def distinct_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with exact duplicates removed."""
    return Dataset(spark, data_dir).songs.distinct()


def whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time in epoch milliseconds and in seconds, truncated toward zero."""
    events = Dataset(spark, data_dir).events
    return events.select("ts", times.millis_to_seconds(F.col("ts")).alias("seconds"))


def start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time in epoch milliseconds and its derived ``start_time``."""
    events = Dataset(spark, data_dir).events
    return events.select("ts", times.start_time(F.col("ts")).alias("start_time"))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour of day."""
    return _count_events_by("hour", spark, data_dir)


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day of month."""
    return _count_events_by("day", spark, data_dir)


def events_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by ISO week number."""
    return _count_events_by("week", spark, data_dir)


def events_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by month of year."""
    return _count_events_by("month", spark, data_dir)


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by calendar year, which helps detect incorrect clocks."""
    return _count_events_by("year", spark, data_dir)


def events_per_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day of week, where Sunday is 0."""
    return _count_events_by("weekday", spark, data_dir)


def _count_events_by(
    calendar_field: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    return count_duplicates(
        star.with_calendar_fields(start_times(spark, data_dir)).select(calendar_field),
        "n_events",
    )


def _create_staged_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    warehouse.append(STAGING_EVENTS, dataset.events)
    warehouse.append(STAGING_SONGS, dataset.songs)
    return warehouse
