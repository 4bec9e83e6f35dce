"""Incremental jobs that load a dataset directory's history and then apply its next delivery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics import star_sql
from playmart.functions.times import midnight_ms
from playmart.incremental import (
    daily_summary,
    delivery_load,
    dimensions,
    extension,
    facts,
    level_history,
    replay,
    retention,
    withdrawal,
)
from playmart.operators.rows import union_all
from playmart.plans import etl, star
from playmart.plans.jobs import BUSINESS_KEYS
from playmart.scratch import ScratchSpace, materialize
from playmart.sources.dataset import Dataset
from playmart.tables import LOAD_ID, TableSpec, Warehouse
from playmart.tables.schema import (
    ARTISTS,
    CORE_TABLES,
    FACT_COLUMNS,
    REJECTED_LOG_LINES,
    REJECTED_SONG_FILES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)

HISTORY_LOAD = "history"
DELIVERY = "delivery"
LATE_SONGS_LOAD = "late-songs"
RETENTION_CUTOFF = date(2021, 1, 1)


def merge_raw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw JSON delivery into a populated warehouse and return before/after row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    warehouse.append(STAGING_EVENTS, dataset.events, HISTORY_LOAD)
    warehouse.append(STAGING_SONGS, dataset.songs, HISTORY_LOAD)
    etl.populate_star(warehouse, dataset.events, dataset.songs, HISTORY_LOAD)
    merge = partial(
        delivery_load.merge_delivery, warehouse, dataset.delivery(), DELIVERY
    )
    return _measure_row_count_change(warehouse, CORE_TABLES, merge)


def merge_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next log delivery's new plays to the fact table and return the added facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_facts(dataset)
    facts.merge_songplays(warehouse, dataset.next_events, DELIVERY)
    return warehouse.read_load(SONGPLAYS, DELIVERY)


def rematch_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill song and artist ids from late-arriving songs and return the replacement facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse_with_facts(dataset)
    facts.rematch_late_catalog(warehouse, dataset.next_songs, DELIVERY)
    return warehouse.read_load(SONGPLAYS, DELIVERY).select(*FACT_COLUMNS)


def export_songplays_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export facts partitioned by day, add a late delivery, and return per-partition statistics."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    facts.export_by_day(
        warehouse, star.build_songplays(dataset.events, dataset.songs), HISTORY_LOAD
    )
    new_facts = star.build_songplays(dataset.next_events, dataset.songs)
    rewritten_dates = facts.export_by_day(warehouse, new_facts, DELIVERY)
    return (
        warehouse.scan(facts.DAILY_EXPORT)
        .groupBy("play_date")
        .agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(F.col(LOAD_ID) == DELIVERY).alias("n_added"),
        )
        .withColumn("rewritten", F.col("play_date").isin(rewritten_dates))
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next log delivery into current_users and return each row with its action."""
    dataset = Dataset(spark, data_dir)
    initial_df = dimensions.get_latest_users(dataset.events)
    return _run_upsert(
        dimensions.CURRENT_USERS,
        initial_df,
        dimensions.upsert_users,
        dataset.next_events,
    )


def upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next catalogue delivery into current_songs and return each row with its action."""
    dataset = Dataset(spark, data_dir)
    initial_df = dimensions.deduplicate_songs(dataset.songs)
    return _run_upsert(
        dimensions.CURRENT_SONGS,
        initial_df,
        dimensions.upsert_songs,
        dataset.next_songs,
    )


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next catalogue delivery into current_artists and return each row with its action."""
    dataset = Dataset(spark, data_dir)
    initial_df = dimensions.deduplicate_artists(dataset.songs)
    return _run_upsert(
        dimensions.CURRENT_ARTISTS,
        initial_df,
        dimensions.upsert_artists,
        dataset.next_songs,
    )


def merge_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next delivery's new start times to the time dimension and return the added rows."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.append(TIME, star.build_time(dataset.events), HISTORY_LOAD)
    dimensions.merge_time(warehouse, dataset.next_events, DELIVERY)
    return warehouse.read_load(TIME, DELIVERY)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods after merging the next delivery's late events."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    level_history.merge_level_history(warehouse, dataset.events, HISTORY_LOAD)
    level_history.merge_level_history(warehouse, dataset.next_events, DELIVERY)
    return warehouse.read(level_history.LEVEL_HISTORY)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary, refresh it with the next delivery, and flag the changed rows."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    daily_summary.refresh_daily_summary(warehouse, dataset.events)
    changed_keys = daily_summary.refresh_daily_summary(
        warehouse, dataset.next_events, dataset.events
    )
    summary = warehouse.read(daily_summary.DAILY_SUMMARY)
    join_key = F.struct(*changed_keys.columns).alias("group")
    return (
        summary.select("*", join_key)
        .join(
            changed_keys.select(join_key, F.lit(True).alias("changed")), "group", "left"
        )
        .select(*summary.columns, F.col("changed").isNotNull().alias("changed"))
    )


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive since the retention cutoff and return before/after row counts."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.append(STAGING_EVENTS, dataset.events, HISTORY_LOAD)
    warehouse.append(USERS, star.build_users(dataset.events), HISTORY_LOAD)
    etl.load_songplays(warehouse, dataset.events, dataset.songs, HISTORY_LOAD)
    inactive_users = retention.find_inactive_users(
        warehouse.read(STAGING_EVENTS), midnight_ms(RETENTION_CUTOFF)
    )
    erase = partial(retention.erase_users, warehouse, inactive_users)
    return _measure_row_count_change(warehouse, retention.LOADED_TABLES, erase)


def withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three deliveries, roll back the second, and return row and key counts per table."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    deliveries = {
        HISTORY_LOAD: (dataset.events, dataset.songs),
        DELIVERY: (dataset.next_events, dataset.next_songs),
    }
    for load_id, (events, songs) in deliveries.items():
        warehouse.append(STAGING_EVENTS, events, load_id)
        warehouse.append(STAGING_SONGS, songs, load_id)
    etl.load_staging(warehouse, dataset.delivery())
    etl.populate_star(warehouse, *map(warehouse.read, STAGING_TABLES))
    counts_before = materialize(
        etl.count_table_rows(warehouse, CORE_TABLES).toDF("table_name", "n_before")
    )

    withdrawal.withdraw_delivery(warehouse, DELIVERY)
    counts_after = etl.count_table_keys(warehouse, CORE_TABLES, BUSINESS_KEYS).select(
        "table_name", F.col("n_rows").alias("n_after"), "n_keys"
    )
    return etl.with_matched_fact_count(
        warehouse, counts_before.join(counts_after, "table_name")
    )


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery, replay rejects with invalid numbers, and return before/after counts."""
    warehouse = Warehouse.temporary(spark)
    etl.run_etl(warehouse, Dataset(spark, data_dir).delivery())
    tables = (*CORE_TABLES, REJECTED_LOG_LINES, REJECTED_SONG_FILES)
    row_counts = _measure_row_count_change(
        warehouse, tables, partial(replay.replay_rejects, warehouse)
    )
    short_names = {
        REJECTED_LOG_LINES.name: "log_rejects",
        REJECTED_SONG_FILES.name: "song_rejects",
    }
    renamed_counts = row_counts.replace(short_names, subset="table_name")
    return etl.with_matched_fact_count(
        warehouse, renamed_counts.toDF("table_name", "n_before", "n_after")
    )


def star_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same SQL query on the star schema after a load, a rollback and a rematch."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)

    def load() -> None:
        warehouse.append(STAGING_EVENTS, dataset.events, HISTORY_LOAD)
        warehouse.append(STAGING_SONGS, dataset.songs, HISTORY_LOAD)
        warehouse.append(STAGING_EVENTS, dataset.next_events, DELIVERY)
        etl.populate_star(warehouse, *map(warehouse.read, STAGING_TABLES))

    def rematch() -> None:
        facts.rematch_late_catalog(warehouse, dataset.next_songs, LATE_SONGS_LOAD)
        for table, build_fn in (
            (SONGS, star.build_songs),
            (ARTISTS, star.build_artists),
        ):
            extension.append_missing(
                warehouse, table, build_fn(dataset.next_songs), LATE_SONGS_LOAD
            )

    rollback = partial(withdrawal.withdraw_delivery, warehouse, DELIVERY)
    results = []
    for stage, operation in enumerate((load, rollback, rematch), start=1):
        operation()
        result = star_sql.query_star(spark, warehouse.location, star_sql.FACTS_BY_LEVEL)
        results.append(
            ScratchSpace(spark).store(result.select(F.lit(stage).alias("stage"), "*"))
        )
    return union_all(results)


def _measure_row_count_change(
    warehouse: Warehouse, tables: tuple[TableSpec, ...], operation: Callable[[], None]
) -> DataFrame:
    counts_before = materialize(etl.count_table_rows(warehouse, tables))
    operation()
    row_counts = counts_before.join(
        etl.count_table_rows(warehouse, tables), "table_name"
    )
    return row_counts.toDF("table_name", "n_rows_before", "n_rows_after")


def _build_warehouse_with_facts(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    warehouse.append(STAGING_EVENTS, dataset.events, HISTORY_LOAD)
    warehouse.append(STAGING_SONGS, dataset.songs, HISTORY_LOAD)
    warehouse.append(
        SONGPLAYS, star.build_songplays(dataset.events, dataset.songs), HISTORY_LOAD
    )
    return warehouse


def _run_upsert(
    table: TableSpec,
    initial_df: DataFrame,
    upsert_fn: Callable[[Warehouse, DataFrame], DataFrame],
    delivery: DataFrame,
) -> DataFrame:
    warehouse = Warehouse.temporary(initial_df.sparkSession)
    warehouse.upsert(table, initial_df)
    changes = upsert_fn(warehouse, delivery)
    return dimensions.with_actions(warehouse.read(table), changes)
