"""Incrementally apply one staged load to the star schema, giving the same result as a full rebuild.

The updated fact table is the existing facts, plus facts for the new plays, plus facts for existing
plays that match the new songs, minus the unmatched facts these supersede. A load without songs
therefore reads no earlier plays or facts, and a load with songs scans the earlier plays once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.incremental.deliveries import get_event_days, start_time_day_filter
from playmart.incremental.facts import find_unmatched_fact_ids
from playmart.incremental.repair import repair_star
from playmart.matching.exact import get_matched_plays_prefiltered, get_unmatched_plays
from playmart.operators.joins import except_distinct
from playmart.operators.rows import repeat_rows
from playmart.plans import star
from playmart.plans.history import StarHistory
from playmart.scratch import ScratchSpace
from playmart.session import side_by_side
from playmart.tables import LOAD_ID, TableSpec, Warehouse
from playmart.tables.schema import (
    ARTISTS,
    CORE_TABLES,
    PLAY_SOURCE_COLUMNS,
    REJECTED_PLAYS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    TIME,
    USERS,
)

log = logging.getLogger(__name__)

DESCRIPTIVE_DIMENSIONS = (USERS, SONGS, ARTISTS)


def apply_load_to_star(warehouse: Warehouse, load_id: str) -> None:
    """Apply the staged load ``load_id`` to the star schema. Safe to retry after a failure.

    Retained facts keep their ids, and the load's plays that produce no fact go to rejected_plays.
    If the star schema contains the output of multiple runs or a partial run, or is missing other
    loads too, it is fully repaired. Otherwise the time table commits the load last.
    """
    warehouse.create(*CORE_TABLES)
    events, songs = (warehouse.read_load(table, load_id) for table in STAGING_TABLES)
    needs_facts = not warehouse.holds(SONGPLAYS, load_id)
    if needs_facts:
        warehouse.replace_load(REJECTED_PLAYS, star.rejected_plays(events), load_id)
    history = StarHistory.of(warehouse)
    if history.runs.keys() - warehouse.commits(TIME) or not history.lacks_only(load_id):
        log.warning(
            "the star is not one result over the loads before %s: repairing it", load_id
        )
        repair_star(warehouse)
        return
    with side_by_side(warehouse.spark) as submit:
        dimensions = [
            (table, star.build_dimension(table, events, songs))
            for table in DESCRIPTIVE_DIMENSIONS
        ]
        futures = [
            submit(append_missing, warehouse, table, rows, load_id)
            for table, rows in dimensions
        ]
        if needs_facts:
            _extend_facts(warehouse, events, songs, load_id)
        for future in futures:
            future.result()
    existing_times = warehouse.read(TIME).filter(
        start_time_day_filter(get_event_days(events)) | F.isnull("start_time")
    )
    missing_times = except_distinct(
        star.get_distinct_event_times(events), existing_times
    )
    warehouse.append(TIME, star.with_calendar_fields(missing_times), load_id)


def append_missing(
    warehouse: Warehouse, table: TableSpec, rows: DataFrame, load_id: str
) -> None:
    """Append the distinct ``rows`` not already in the table, using null-safe comparison."""
    warehouse.append(table, except_distinct(rows, warehouse.read(table)), load_id)


def _extend_facts(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame, load_id: str
) -> None:
    """Retract superseded facts, then append new ones, so a retry cannot retract different facts."""
    catalogue = warehouse.read(STAGING_SONGS)
    weighted_facts = star.build_weighted_facts(events, catalogue)
    existing_events, existing_songs = (
        warehouse.scan(table).filter(F.col(LOAD_ID) != load_id)
        for table in STAGING_TABLES
    )
    with ScratchSpace(warehouse.spark) as scratch:
        if warehouse.loads(STAGING_EVENTS) - {load_id} and not songs.isEmpty():
            existing_plays = star.filter_valid_plays(existing_events).select(
                *PLAY_SOURCE_COLUMNS
            )
            matched_plays = scratch.store(
                get_matched_plays_prefiltered(existing_plays, songs, scratch)
            )
            newly_matched_plays = scratch.store(
                get_unmatched_plays(matched_plays, existing_songs)
            )
            superseded_ids = find_unmatched_fact_ids(
                warehouse.read(SONGPLAYS), newly_matched_plays, scratch
            )
            warehouse.retract(SONGPLAYS, superseded_ids, load_id)
            weighted_facts = weighted_facts.unionByName(
                star.match_facts(matched_plays, songs, "inner")
            )
        facts = repeat_rows(
            weighted_facts, "n_facts", star.estimate_max_duplicates(catalogue)
        )
        warehouse.append(SONGPLAYS, facts, load_id)
