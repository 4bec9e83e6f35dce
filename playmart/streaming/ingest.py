"""Streaming ingestion: load staging, the star schema and songplays, and deduplicate events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.events import EVENT_KEY, is_play
from playmart.incremental.deliveries import get_new_events
from playmart.incremental.extension import apply_load_to_star
from playmart.plans import etl, staging
from playmart.sources.dataset import FILES_PER_BATCH, RawSource
from playmart.sources.json_records import validate_json_paths
from playmart.sources.listed_files import read_documents, read_lines
from playmart.sources.raw import FileStore
from playmart.streaming import runner
from playmart.streaming.landings import LandingZone, stage_batch, start_staging_stream
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import (
    CORE_TABLES,
    REJECTED_LOG_LINES,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
)

DISTINCT_EVENTS = TableSpec(
    "distinct_events", STAGING_EVENTS.types, order_by=("ts", *EVENT_KEY)
)


def start_warehouse_stream(
    warehouse: Warehouse,
    source: RawSource,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that updates all seven core tables as log and catalogue files arrive.

    After each micro-batch the star schema reflects all staged data, whether a play or its song
    arrived first. Retained facts keep their ids, and late data is never dropped. A batch containing
    songs searches all earlier plays, so each batch takes all available files unless
    ``files_per_batch`` is set.
    """
    if source.song_archive or not isinstance(source.store, FileStore):
        raise ValueError("only files can be followed, not archives")
    read_songs = read_lines if source.song_lines else read_documents
    song_zone = LandingZone(
        STAGING_SONGS, source.song_prefix, read_songs, staging.SONG_PATHS
    )
    zones = [_log_landing_zone(source.log_prefix, source.log_paths), song_zone]
    warehouse.create(*CORE_TABLES)

    def update_star_schema(load_id: str) -> None:
        for table in (*STAR_TABLES, SONGPLAYS.retractions, REJECTED_PLAYS):
            warehouse.merge_loads(table, keep=load_id)
        apply_load_to_star(warehouse, load_id)

    return start_staging_stream(
        warehouse, zones, interval, files_per_batch, update_star_schema
    )


def ingest_log_files(
    warehouse: Warehouse,
    prefix: str,
    json_paths: Sequence[str],
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stage the log files under ``prefix`` as they arrive, regardless of file name or age."""
    return start_staging_stream(
        warehouse, [_log_landing_zone(prefix, json_paths)], interval, files_per_batch
    )


def ingest_log(
    warehouse: Warehouse,
    lines: DataFrame,
    json_paths: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Stage a stream of numbered log ``lines``, routing invalid lines to the reject table."""
    validate_json_paths(json_paths, STAGING_EVENTS.schema)
    warehouse.create(STAGING_EVENTS, REJECTED_LOG_LINES)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        stage_batch(warehouse, STAGING_EVENTS, batch, json_paths, load_id)

    return runner.start(warehouse, [STAGING_EVENTS], lines, write_batch, interval)


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return the loaded, rejected and play counts and the timestamp range for each log file."""
    loaded = warehouse.scan(STAGING_EVENTS).select(
        "file_path", "page", "ts", F.lit(True).alias("ok")
    )
    rejects = staging.get_current_rejects(warehouse, STAGING_EVENTS)
    rejected = rejects.select("file_path", F.lit(False).alias("ok"))
    return (
        loaded.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.count_if("ok").alias("n_loaded"),
            F.count_if(~F.col("ok")).alias("n_bad"),
            F.count_if(is_play()).alias("n_plays"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def load_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the songplays fact table by joining streaming plays to a static ``catalogue``."""
    warehouse.create(SONGPLAYS)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        for table in (SONGPLAYS, REJECTED_PLAYS):
            warehouse.merge_loads(table, keep=load_id)
        etl.load_songplays(warehouse, batch, catalogue, load_id)

    return runner.start(warehouse, [SONGPLAYS], events, write_batch, interval)


def dedupe_events(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each event's first occurrence to distinct_events, however late its duplicates arrive.

    The target table serves as the deduplication state. It is sorted by time, so each micro-batch
    reads only the days it covers. ``dropDuplicates`` without a watermark would keep a second copy of
    the whole log in the state store.
    """
    warehouse.create(DISTINCT_EVENTS)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        warehouse.merge_loads(DISTINCT_EVENTS, keep=load_id)
        new_events = get_new_events(batch, warehouse.read(DISTINCT_EVENTS))
        warehouse.append(DISTINCT_EVENTS, new_events, load_id)

    return runner.start(warehouse, [DISTINCT_EVENTS], events, write_batch, interval)


def _log_landing_zone(prefix: str, json_paths: Sequence[str]) -> LandingZone:
    validate_json_paths(json_paths, STAGING_EVENTS.schema)
    return LandingZone(STAGING_EVENTS, prefix, read_lines, json_paths)
