"""Replay records that were rejected only because a number does not fit its column type.

Each reject stores its raw text, JSON paths and delivery, so the source files are not needed. A
recovered row belongs to its original delivery and is removed if that delivery is withdrawn.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.incremental.extension import apply_load_to_star
from playmart.incremental.waiting import invalidate_edition
from playmart.operators.rows import union_all
from playmart.plans import staging
from playmart.sources.json_records import STATUS_BAD_VALUE, parse_records
from playmart.tables import DELIVERY, LOAD_ID, TableSpec, Warehouse, distinct_values
from playmart.tables.schema import REJECT_TABLES, STAGING_EVENTS, STAGING_TABLES, TIME

LOAD_PREFIX = "rejects-replay."


def replay_rejects(warehouse: Warehouse) -> None:
    """Stage each reject that is a single JSON object, replacing its invalid numbers with null.

    Recovered records are removed from the reject tables, other rejects are kept, and the star
    schema is updated. Rejects from before a reset are ignored. Call again to resume after a
    failure; if there is nothing to recover, no table changes.
    """
    n_started = sum(
        load_id.startswith(LOAD_PREFIX) for load_id in warehouse.commits(STAGING_EVENTS)
    )
    if n_started and not warehouse.holds(TIME, f"{LOAD_PREFIX}{n_started}"):
        _replay_load(warehouse, f"{LOAD_PREFIX}{n_started}")
    if not all(
        _get_recoverable_rejects(warehouse, table).isEmpty() for table in STAGING_TABLES
    ):
        _replay_load(warehouse, f"{LOAD_PREFIX}{n_started + 1}")


def _replay_load(warehouse: Warehouse, load_id: str) -> None:
    """Run or resume one replay load.

    Staging commits first and determines which deliveries' rejects to delete. The time table
    commits last, marking the replay as complete.
    """
    invalidate_edition(warehouse)
    for table in STAGING_TABLES:
        warehouse.append(table, _reparse_rejects(warehouse, table), load_id)
        replayed_deliveries = (
            warehouse.scan(table)
            .filter(F.col(LOAD_ID) == load_id)
            .select(DELIVERY)
            .distinct()
        )
        match_columns = {
            "reason": F.lit(STATUS_BAD_VALUE),
            "staging_life": F.lit(warehouse.life_of(table)),
        }
        warehouse.delete(
            REJECT_TABLES[table.name], replayed_deliveries.withColumns(match_columns)
        )
    apply_load_to_star(warehouse, load_id)
    warehouse.append(TIME, warehouse.read(TIME).limit(0), load_id)


def _get_recoverable_rejects(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    return staging.get_current_rejects(warehouse, table).filter(
        F.col("reason") == STATUS_BAD_VALUE
    )


def _reparse_rejects(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    rejects = _get_recoverable_rejects(warehouse, table).select(
        "text", "json_paths", *table.lineage
    )
    parsed_dfs = (
        parse_records(
            rejects.filter(F.col("json_paths") == paths),
            table.schema,
            json.loads(paths),
        )
        for paths in distinct_values(rejects, "json_paths")
    )
    empty_df = warehouse.scan(table).drop(LOAD_ID).limit(0)
    return union_all(
        [empty_df, *(df.select("row.*", *table.lineage) for df in parsed_dfs)]
    )
