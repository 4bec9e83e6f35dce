"""Entry points for resetting, loading and fully refreshing the warehouse.

Each table commits independently, so a failure stops the run and leaves earlier tables loaded.
Rerunning with the same ``load_id`` loads only the remaining tables. A new ``load_id`` is
append-only: staging grows, and a full result over all staged data is appended to the star schema.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.rows import create_literal_df, union_all
from playmart.plans import history, staging, star
from playmart.session import side_by_side
from playmart.sources import json_records
from playmart.sources.dataset import RawSource
from playmart.tables import LOAD_ID, TableSpec, Warehouse, new_load_id
from playmart.tables.schema import (
    CONTROL_TABLES,
    CORE_TABLES,
    LOAD_HISTORY,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)

log = logging.getLogger(__name__)


def reset_schema(warehouse: Warehouse) -> None:
    """Drop and recreate the seven core tables, leaving all other tables untouched."""
    warehouse.drop(*CORE_TABLES)
    warehouse.create(*CORE_TABLES)


def load_staging(
    warehouse: Warehouse,
    source: RawSource,
    load_id: str | None = None,
    strict: bool = False,
) -> None:
    """Append the event log and then the song catalog to staging, without loading star tables."""
    run_etl(warehouse, source, load_id, strict, stop_after=STAGING_SONGS.name)


def load_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    song_catalog: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append the facts built from ``events``, and write invalid plays to rejected_plays."""
    load_id = load_id or new_load_id()
    if warehouse.holds(SONGPLAYS, load_id):
        return
    with side_by_side(warehouse.spark) as submit:
        future = submit(
            warehouse.replace_load, REJECTED_PLAYS, star.rejected_plays(events), load_id
        )
        facts = star.build_songplays(events, song_catalog)
        future.result()
    warehouse.append(SONGPLAYS, facts, load_id)


def populate_star(
    warehouse: Warehouse,
    events: DataFrame,
    song_catalog: DataFrame,
    load_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Append to the fact table and then to the four dimensions, or up to ``stop_after``.

    A later rollback assumes that ``events`` and ``song_catalog`` held all data staged so far.
    """
    load_id = load_id or new_load_id()
    tables = _get_tables_up_to(STAR_TABLES, stop_after)
    pending = [table for table in tables if not warehouse.holds(table, load_id)]
    _load_star_tables(warehouse, events, song_catalog, pending, load_id)


def run_etl(
    warehouse: Warehouse,
    source: RawSource,
    load_id: str | None = None,
    strict: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Load ``source`` into staging and the star schema, and return the tables this run committed.

    ``stop_after`` names the last table to load, so a load can be split across two batch windows.
    """
    load_id = load_id or new_load_id()
    json_records.validate_json_paths(source.log_paths, STAGING_EVENTS.schema)
    tables = _get_tables_up_to(CORE_TABLES, stop_after)
    warehouse.create(LOAD_HISTORY)
    already_loaded = [
        table.name for table in CORE_TABLES if warehouse.holds(table, load_id)
    ]
    pending = [table for table in tables if table.name not in already_loaded]
    committed = []

    def on_commit(table: TableSpec) -> None:
        committed.append(table.name)
        log.info("load %s: committed %s", load_id, table.name)

    loaders = (staging.load_log_events, staging.load_song_catalog)
    try:
        for table, loader in zip(STAGING_TABLES, loaders):
            if table in pending:
                loader(warehouse, source, load_id, strict)
                on_commit(table)
        star_tables = [table for table in pending if table in STAR_TABLES]
        _load_star_tables(
            warehouse,
            *map(warehouse.read, STAGING_TABLES),
            star_tables,
            load_id,
            on_commit,
        )
    finally:
        _record_run(warehouse, load_id, already_loaded, committed)
    return committed


def full_refresh(warehouse: Warehouse, source: RawSource, strict: bool = False) -> None:
    """Rebuild the warehouse from ``source`` alone, also dropping earlier rejects and load history.

    The sources are opened first, so that a mistyped prefix fails before anything is dropped.
    """
    json_records.validate_json_paths(source.log_paths, STAGING_EVENTS.schema)
    source.log_records(warehouse.spark)
    source.song_records(warehouse.spark)
    reset_schema(warehouse)
    warehouse.drop(*CONTROL_TABLES)
    run_etl(warehouse, source, strict=strict)


def count_table_rows(warehouse: Warehouse, tables: tuple[TableSpec, ...]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    row_counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for table in tables
    )
    return union_all(row_counts)


def count_table_keys(
    warehouse: Warehouse, tables: tuple[TableSpec, ...], key_cols: Mapping[str, str]
) -> DataFrame:
    """Count each table's rows, and the distinct and null values of its column in ``key_cols``."""
    counts = (
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(key_cols[table.name]).alias("n_keys"),
            F.count_if(F.col(key_cols[table.name]).isNull()).alias("n_null_keys"),
        )
        for table in tables
    )
    return union_all(counts)


def with_matched_fact_count(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Add ``n_matched``, the count of facts with a song ID, to the report's songplays row."""
    matched_count = warehouse.read(SONGPLAYS).agg(
        F.lit(SONGPLAYS.name).alias("table_name"), F.count("song_id").alias("n_matched")
    )
    return report.join(matched_count, "table_name", "left")


def describe_table_columns(
    warehouse: Warehouse, tables: tuple[TableSpec, ...]
) -> DataFrame:
    """List each table's data columns as registered in the catalog, with the table's row count."""
    rows = []
    for table in tables:
        dtypes = warehouse.scan(table).drop(LOAD_ID, *table.lineage).dtypes
        rows += [
            (table.name, ordinal, *column)
            for ordinal, column in enumerate(dtypes, start=1)
        ]
    schema = {
        "table_name": "string",
        "column_no": "int",
        "column_name": "string",
        "data_type": "string",
    }
    column_metadata = create_literal_df(warehouse.spark, rows, schema)
    return column_metadata.join(count_table_rows(warehouse, tables), "table_name")


def _get_tables_up_to(
    tables: tuple[TableSpec, ...], stop_after: str | None
) -> tuple[TableSpec, ...]:
    names = [table.name for table in tables]
    if stop_after not in (None, *names):
        raise ValueError(f"stop_after must be one of {names}")
    return tables[: names.index(stop_after) + 1] if stop_after else tables


def _load_star_tables(
    warehouse: Warehouse,
    events: DataFrame,
    song_catalog: DataFrame,
    tables: list[TableSpec],
    load_id: str,
    on_commit: Callable[[TableSpec], None] | None = None,
) -> None:
    """Write the tables concurrently, since they are independent, and commit them sequentially."""
    with warehouse.scratch() as scratch, side_by_side(warehouse.spark) as submit:

        def write_dimension(table: TableSpec) -> str:
            dimension = star.build_dimension(table, events, song_catalog)
            return warehouse.draft(table, dimension, load_id, scratch)

        futures = {
            table.name: submit(write_dimension, table)
            for table in tables
            if table is not SONGPLAYS
        }
        for table in tables:
            if table is SONGPLAYS:
                history.record_star_run(warehouse, load_id)
                load_songplays(warehouse, events, song_catalog, load_id)
            else:
                warehouse.adopt(table, futures[table.name].result(), load_id)
            if on_commit:
                on_commit(table)


def _record_run(
    warehouse: Warehouse, load_id: str, already_loaded: list[str], committed: list[str]
) -> None:
    """Record in load_history which run of this load committed each table.

    The history is informational: a restart relies only on each table's own commit markers. If a
    run is killed before it gets here, the next run backfills its entries.
    """
    load_history = warehouse.read_load(LOAD_HISTORY, load_id).select(
        "table_name", "run_no"
    )
    recorded_runs = dict(load_history.collect()) if already_loaded else {}
    killed_run_no = max(recorded_runs.values(), default=0) + 1
    run_by_table = {
        name: recorded_runs.get(name, killed_run_no) for name in already_loaded
    }
    run_by_table |= dict.fromkeys(committed, max(run_by_table.values(), default=0) + 1)
    if run_by_table and run_by_table != recorded_runs:
        rows = [(load_id, name, run_no) for name, run_no in run_by_table.items()]
        updated_history = create_literal_df(warehouse.spark, rows, LOAD_HISTORY.types)
        warehouse.replace_load(LOAD_HISTORY, updated_history, load_id)
