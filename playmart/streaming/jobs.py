"""Streaming jobs that process all available data in a dataset directory and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.dataset import FILES_PER_BATCH, Dataset
from playmart.streaming import counters, ingest, journeys
from playmart.tables import Warehouse
from playmart.tables.schema import SONGPLAYS


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log files and return the loaded and rejected line counts per file."""
    warehouse = Warehouse.temporary(spark)
    source = Dataset(spark, data_dir).delivery()
    lines = source.store.stream_lines(spark, source.log_prefix, FILES_PER_BATCH)
    ingest.ingest_log(warehouse, lines, source.log_paths).awaitTermination()
    return ingest.summarize_ingested_files(warehouse)


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table by joining streaming plays to the song catalogue."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    ingest.load_songplays(
        warehouse, dataset.stream_events(), dataset.songs
    ).awaitTermination()
    return warehouse.read(SONGPLAYS)


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across the historical data and the next delivery."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    batch_size = min(len(dataset.events.inputFiles()), FILES_PER_BATCH)
    events = dataset.stream_events(with_next=True, files_per_batch=max(batch_size, 1))
    ingest.dedupe_events(warehouse, events).awaitTermination()
    return warehouse.read(ingest.DISTINCT_EVENTS)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of events, plays and errors per subscription level."""
    warehouse = Warehouse.temporary(spark)
    counters.hourly_activity(
        warehouse, Dataset(spark, data_dir).stream_events()
    ).awaitTermination()
    return warehouse.read(counters.HOURLY_ACTIVITY)


def stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five songs in each sliding 24-hour window."""
    warehouse = Warehouse.temporary(spark)
    counters.trending_songs(
        warehouse, Dataset(spark, data_dir).stream_events()
    ).awaitTermination()
    return warehouse.read(counters.TRENDING_SONGS)


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's current level, location and running counts."""
    warehouse = Warehouse.temporary(spark)
    counters.current_users(
        warehouse, Dataset(spark, data_dir).stream_events()
    ).awaitTermination()
    return warehouse.read(counters.LIVE_USERS)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's events into visits using a 30-minute inactivity gap."""
    warehouse = Warehouse.temporary(spark)
    journeys.user_visits(
        warehouse, Dataset(spark, data_dir).stream_events()
    ).awaitTermination()
    return warehouse.read(journeys.VISITS)


def stream_upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each submitted upgrade to the upgrade page views in the preceding 30 minutes."""
    warehouse = Warehouse.temporary(spark)
    events = Dataset(spark, data_dir).stream_events()
    journeys.upgrade_attribution(warehouse, events).awaitTermination()
    return warehouse.read(journeys.UPGRADE_ATTRIBUTIONS)
