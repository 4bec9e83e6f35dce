"""Incremental fact table loads, rematching for late-arriving songs, and the daily export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.functions.times import start_time
from playmart.incremental.deliveries import (
    get_event_days,
    start_time_day_filter,
    get_new_events,
)
from playmart.incremental.waiting import waiting_plays
from playmart.matching.exact import (
    get_matched_plays_prefiltered,
    prefilter_catalogue_by_name,
    get_unmatched_plays,
)
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import VALUES_PER_BLOCK, with_row_number
from playmart.operators.rows import count_duplicates, digest, repeat_rows
from playmart.operators.sieve import BloomFilter
from playmart.plans import etl, star
from playmart.plans.layouts import BY_PLAY_DATE
from playmart.scratch import ScratchSpace
from playmart.tables import LOAD_ID, TableSpec, Warehouse, distinct_values
from playmart.tables.schema import (
    FACT_COLUMNS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)

SUPERSEDED_FACTS = TableSpec("superseded_facts", {"songplay_id": "bigint"})
DAILY_EXPORT = TableSpec(
    "songplays_export",
    {**{name: SONGPLAYS.types[name] for name in FACT_COLUMNS}, LOAD_ID: "string"},
    partitions=(BY_PLAY_DATE,),
)

PLAY_COLUMNS = [name for name in FACT_COLUMNS if name not in ("song_id", "artist_id")]


def merge_songplays(warehouse: Warehouse, delivery: DataFrame, load_id: str) -> None:
    """Stage the delivery's new records and append their facts, leaving existing facts unchanged.

    Staging is the source of truth for what has been loaded. It commits first and the facts are built
    from the staged load, so a retry with the same ``load_id`` processes exactly the same records.
    """
    new_events = get_new_events(delivery, warehouse.read(STAGING_EVENTS))
    warehouse.append(STAGING_EVENTS, new_events, load_id)
    staged_events = warehouse.read_load(STAGING_EVENTS, load_id)
    etl.load_songplays(warehouse, staged_events, warehouse.read(STAGING_SONGS), load_id)


def rematch_late_catalog(
    warehouse: Warehouse, new_songs: DataFrame, load_id: str
) -> None:
    """Replace unmatched facts that now match late-arriving songs, and stage those songs.

    The replacements are appended to songplays as load ``load_id``. The superseded ids are persisted
    first, so a retry retracts exactly the same facts. No fact file is rewritten, and only plays
    that are still unmatched are scanned.
    """
    if warehouse.holds(STAGING_SONGS, load_id):
        return
    if not warehouse.holds(SONGPLAYS, load_id):
        pending_plays = waiting_plays(warehouse)
        with ScratchSpace(warehouse.spark) as scratch:
            matched_plays = get_matched_plays_prefiltered(
                pending_plays, new_songs, scratch
            )
            existing_songs = prefilter_catalogue_by_name(
                warehouse.read(STAGING_SONGS), new_songs, scratch
            )
            newly_matched_plays = scratch.store(
                get_unmatched_plays(matched_plays, existing_songs)
            )
            superseded_ids = find_unmatched_fact_ids(
                warehouse.read(SONGPLAYS), newly_matched_plays, scratch
            )
            warehouse.replace_load(SUPERSEDED_FACTS, superseded_ids, load_id)
            weighted_facts = star.match_facts(newly_matched_plays, new_songs, "inner")
            replacements = repeat_rows(
                weighted_facts, "n_facts", star.estimate_max_duplicates(new_songs)
            )
            warehouse.append(SONGPLAYS, replacements, load_id)
    warehouse.retract(
        SONGPLAYS, warehouse.read_load(SUPERSEDED_FACTS, load_id), load_id
    )
    warehouse.append(STAGING_SONGS, new_songs, load_id)


def export_by_day(warehouse: Warehouse, facts: DataFrame, load_id: str) -> list[date]:
    """Add ``facts`` to the export, overwriting only the affected partitions. Returns their dates.

    Rows are tagged with their load id, so re-exporting a load replaces its earlier rows.
    """
    warehouse.create(DAILY_EXPORT)
    with ScratchSpace(warehouse.spark) as scratch:
        new_facts = scratch.store(
            DAILY_EXPORT.as_stored(facts.withColumn(LOAD_ID, F.lit(load_id)))
        )
        dates = distinct_values(new_facts, BY_PLAY_DATE.name)
        existing_facts = warehouse.scan(DAILY_EXPORT).filter(
            F.col(BY_PLAY_DATE.name).isin(dates) & (F.col(LOAD_ID) != load_id)
        )
        warehouse.replace_folders(DAILY_EXPORT, existing_facts.unionByName(new_facts))
    return dates


def find_unmatched_fact_ids(
    songplays: DataFrame, plays: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return the id of one existing unmatched fact for each row in ``plays``.

    Facts do not store the song title, so facts that agree on all other play columns are
    interchangeable and it is enough to select the right number of them. Only the plays' days are
    scanned, and a hash of those columns is the join key. The merge hint keeps Spark from mistaking
    the narrow table of counts for one small enough to broadcast.
    """
    join_key = F.struct(*digest(PLAY_COLUMNS)).alias("play")
    plays_with_time = plays.withColumn("start_time", start_time(F.col("ts")))
    play_counts = count_duplicates(plays_with_time.select(join_key), "n_wanted").hint(
        "merge"
    )
    is_unmatched = F.col("song_id").isNull() & F.col("artist_id").isNull()
    unmatched_facts = songplays.filter(
        is_unmatched & start_time_day_filter(get_event_days(plays))
    )
    bloom_key = F.xxhash64(*PLAY_COLUMNS)
    unmatched_facts = BloomFilter(plays_with_time, bloom_key, scratch).passing(
        unmatched_facts, bloom_key
    )
    candidates = join_skewed(
        unmatched_facts.select(join_key, "songplay_id"), play_counts, "play"
    )
    block_id = int_div(F.col("songplay_id"), VALUES_PER_BLOCK)
    ranked = with_row_number(
        candidates, ["play"], block_id, ["songplay_id"], "position"
    )
    return ranked.filter(F.col("position") <= F.col("n_wanted")).select("songplay_id")
