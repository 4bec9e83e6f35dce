"""Daily load that merges a raw delivery into a populated warehouse without creating duplicates.

Rerunning the full load plan would append the whole star schema again. This load adds only facts for
new records and missing dimension rows, and rematches existing facts against late-arriving songs.
"""

from __future__ import annotations

from playmart.incremental import dimensions, facts
from playmart.incremental.extension import append_missing
from playmart.operators.sieve import except_distinct_prefiltered
from playmart.plans import ledger, staging, star
from playmart.scratch import ScratchSpace
from playmart.sources.dataset import RawSource
from playmart.sources.json_records import select_valid_rows
from playmart.tables import Warehouse
from playmart.tables.schema import (
    ARTISTS,
    CORE_TABLES,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
)


def merge_delivery(warehouse: Warehouse, delivery: RawSource, load_id: str) -> None:
    """Merge ``delivery``, loading the catalogue first so that new plays can match new songs.

    Songs are committed as load ``<load_id>.songs`` and the log as ``<load_id>.log``. After a
    failure, retry with the same ``load_id``.
    """
    warehouse.create(*CORE_TABLES)
    songs_load_id = f"{load_id}.songs"
    log_load_id = f"{load_id}.log"
    log_records, log_files = ledger.open_source(warehouse, STAGING_EVENTS, delivery)
    song_records, song_files = ledger.open_source(warehouse, STAGING_SONGS, delivery)
    with ScratchSpace(warehouse.spark) as scratch:
        parsed_log = scratch.store(staging.parse_log(log_records, delivery.log_paths))
        parsed_songs = scratch.store(staging.parse_songs(song_records))
        ledger.record_ingested_files(
            warehouse, STAGING_SONGS, song_files, songs_load_id
        )
        ledger.record_ingested_files(warehouse, STAGING_EVENTS, log_files, log_load_id)
        log_rejects, song_rejects = map(staging.bad_records, (parsed_log, parsed_songs))
        staging.write_rejects(
            warehouse, STAGING_SONGS, song_rejects, staging.SONG_PATHS, songs_load_id
        )
        unstaged_songs = except_distinct_prefiltered(
            select_valid_rows(parsed_songs), warehouse.read(STAGING_SONGS)
        )
        facts.rematch_late_catalog(
            warehouse, scratch.store(unstaged_songs), songs_load_id
        )
        staging.write_rejects(
            warehouse, STAGING_EVENTS, log_rejects, delivery.log_paths, log_load_id
        )
        facts.merge_songplays(warehouse, select_valid_rows(parsed_log), log_load_id)

    new_songs = warehouse.read_load(STAGING_SONGS, songs_load_id)
    new_events = warehouse.read_load(STAGING_EVENTS, log_load_id)
    append_missing(warehouse, SONGS, star.build_songs(new_songs), songs_load_id)
    append_missing(warehouse, ARTISTS, star.build_artists(new_songs), songs_load_id)
    append_missing(warehouse, USERS, star.build_users(new_events), log_load_id)
    dimensions.merge_time(warehouse, new_events, log_load_id)
