"""End-to-end jobs that each load a dataset directory into a new temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import filter_plays
from playmart.operators.keys import NotNullViolation
from playmart.operators.rows import create_literal_df, repeat_rows
from playmart.plans import etl, layouts, staging, star
from playmart.sources.dataset import Dataset
from playmart.tables import LOAD_ID, Warehouse, stored
from playmart.tables.schema import (
    ARTISTS,
    CORE_TABLES,
    LOAD_HISTORY,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)

DECLARED_KEYS = {table.name: table.key[0] for table in STAR_TABLES}
BUSINESS_KEYS = DECLARED_KEYS | {
    STAGING_EVENTS.name: "user_id",
    STAGING_SONGS.name: "song_id",
    SONGPLAYS.name: "user_id",
}
NEW_YEAR_WEEK = (datetime(2020, 12, 28), datetime(2021, 1, 4))


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL on the raw log and song catalog, and count each table's rows and keys."""
    warehouse = Warehouse.temporary(spark)
    etl.run_etl(warehouse, Dataset(spark, data_dir).delivery())
    return etl.count_table_keys(warehouse, CORE_TABLES, BUSINESS_KEYS).drop(
        "n_null_keys"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a populated warehouse from the raw JSON, and return its fact table."""
    warehouse = Warehouse.temporary(spark)
    source = Dataset(spark, data_dir).delivery()
    etl.run_etl(warehouse, source)
    etl.full_refresh(warehouse, source)
    return warehouse.read(SONGPLAYS)


def reset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse with populated staging tables, and list each table's columns."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.append(STAGING_EVENTS, dataset.events)
    warehouse.append(STAGING_SONGS, dataset.songs)
    etl.reset_schema(warehouse)
    return etl.describe_table_columns(warehouse, CORE_TABLES)


def load_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into staging using its JSONPaths mapping, quarantining bad lines."""
    warehouse = Warehouse.temporary(spark)
    staging.load_log_events(warehouse, Dataset(spark, data_dir).delivery())
    return warehouse.read(STAGING_EVENTS)


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw song catalog into staging by JSON key name, quarantining bad files."""
    warehouse = Warehouse.temporary(spark)
    staging.load_song_catalog(warehouse, Dataset(spark, data_dir).delivery())
    return warehouse.read(STAGING_SONGS)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each log file atomically, and report its load status."""
    return staging.load_whole_files(
        Warehouse.temporary(spark), Dataset(spark, data_dir).delivery()
    )


def populate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the five star tables from staging, and count their rows and declared keys."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    etl.populate_star(warehouse, dataset.events, dataset.songs)
    return etl.count_table_keys(warehouse, STAR_TABLES, DECLARED_KEYS)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, joining each play to the song catalog by name and duration."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    etl.load_songplays(warehouse, dataset.events, dataset.songs)
    return warehouse.read(SONGPLAYS)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension, built from all logged events."""
    return stored(USERS, star.build_users(Dataset(spark, data_dir).events))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension, built from the song catalog."""
    return stored(SONGS, star.build_songs(Dataset(spark, data_dir).songs))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension, built from the song catalog."""
    return stored(ARTISTS, star.build_artists(Dataset(spark, data_dir).songs))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, with calendar fields for every second that has an event."""
    return stored(TIME, star.build_time(Dataset(spark, data_dir).events))


def rerun_etl_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two batches without a reset in between, and report table row counts after each."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    batches = {
        1: (dataset.events, dataset.songs),
        2: (dataset.next_events, dataset.next_songs),
    }
    counts = []
    for run_no, (events, songs) in batches.items():
        warehouse.append(STAGING_EVENTS, events)
        warehouse.append(STAGING_SONGS, songs)
        etl.populate_star(
            warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
        )
        counts += [
            (run_no, *row)
            for row in etl.count_table_rows(warehouse, CORE_TABLES).collect()
        ]
    return create_literal_df(
        spark, counts, {"run_no": "int", "table_name": "string", "n_rows": "bigint"}
    )


def resume_etl_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after the fact table, restart twice, and report which run committed each table."""
    location = Warehouse.temporary(spark).location
    source = Dataset(spark, data_dir).delivery()
    for stop_after in (SONGPLAYS.name, None, None):
        warehouse = Warehouse.at(spark, location)
        etl.run_etl(warehouse, source, load_id="delivery", stop_after=stop_after)
    runs = (
        warehouse.read(LOAD_HISTORY)
        .drop(LOAD_ID)
        .toDF("table_name", "committed_in_run")
    )
    rows = [(table.name, len(warehouse.loads(table))) for table in CORE_TABLES]
    commit_counts = create_literal_df(
        spark, rows, {"table_name": "string", "n_commits": "int"}
    )
    row_counts = etl.count_table_rows(warehouse, CORE_TABLES)
    return row_counts.join(runs, "table_name").join(commit_counts, "table_name")


def not_null_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert validated and unvalidated plays as facts, and report which inserts fail NOT NULL."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    batches = (
        star.filter_valid_plays(dataset.events),
        filter_plays(dataset.next_events),
        star.filter_valid_plays(dataset.next_events),
    )
    results = []
    n_before = 0
    max_duplicates = star.estimate_max_duplicates(dataset.songs)
    for attempt, plays in enumerate(batches, start=1):
        facts = repeat_rows(
            star.match_facts(plays, dataset.songs), "n_facts", max_duplicates
        )
        try:
            warehouse.append(SONGPLAYS, facts)
            nulls_by_col = {}
        except NotNullViolation as violation:
            nulls_by_col = violation.null_counts
        n_after = warehouse.read(SONGPLAYS).count()
        n_attempted = facts.count() if nulls_by_col else n_after - n_before
        null_counts = (nulls_by_col.get(name, 0) for name in SONGPLAYS.not_null)
        results.append((attempt, n_attempted, *null_counts, not nulls_by_col, n_after))
        n_before = n_after
    count_types = dict.fromkeys(
        ("n_offered", "n_null_start_time", "n_null_user_id"), "bigint"
    )
    schema = {
        "attempt": "int",
        **count_types,
        "committed": "boolean",
        "n_rows_after": "bigint",
    }
    return create_literal_df(spark, results, schema)


def append_songplays_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two loads of facts, continuing the surrogate key sequence across loads."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    for load_no, events in enumerate((dataset.events, dataset.next_events), start=1):
        warehouse.append(
            SONGPLAYS, star.build_songplays(events, dataset.songs), str(load_no)
        )
    load_no = F.col(LOAD_ID).cast("int").alias("load_no")
    return warehouse.scan(SONGPLAYS).select(*SONGPLAYS.columns, load_no)


def songplays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts clustered by user, and aggregate the stored table per user."""
    dataset = Dataset(spark, data_dir)
    songplays = stored(SONGPLAYS, star.build_songplays(dataset.events, dataset.songs))
    return layouts.summarize_listening_per_user(songplays)


def songplays_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts sorted by time, and read back only the week around New Year 2021."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.append(
        layouts.SONGPLAYS_BY_TIME, star.build_songplays(dataset.events, dataset.songs)
    )
    return layouts.read_period(warehouse, *NEW_YEAR_WEEK)


def star_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide table with exactly one row per fact."""
    dataset = Dataset(spark, data_dir)
    return layouts.denormalize(
        repeat_rows(
            star.get_weighted_facts(dataset),
            "n_facts",
            star.estimate_max_duplicates(dataset.songs),
        ),
        star.build_users(dataset.events),
        star.build_songs(dataset.songs),
        star.build_artists(dataset.songs),
    )
