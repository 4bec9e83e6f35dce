"""Upserts for current-state (SCD Type 1) dimensions and incremental time dimension loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import filter_listener_events
from playmart.incremental.deliveries import get_event_days, start_time_day_filter
from playmart.operators.rows import count_duplicates, first_per_group, order_nulls_last
from playmart.plans import star
from playmart.scratch import ScratchSpace
from playmart.tables import BY_REVISION, TableSpec, Warehouse
from playmart.tables.schema import ARTISTS, SONGS, TIME, USERS


def _current(table: TableSpec, **extra_types: str) -> TableSpec:
    return TableSpec(
        f"current_{table.name}",
        {**table.types, **extra_types},
        key=table.key,
        partitions=(BY_REVISION,),
    )


CURRENT_USERS = _current(USERS, last_ts="bigint")
CURRENT_SONGS = _current(SONGS)
CURRENT_ARTISTS = _current(ARTISTS)

LATEST_LOAD = "latest"
USER_DEDUP_ORDER = ("last_ts", "level", "first_name", "last_name", "gender")
SONG_DEDUP_ORDER = ("year", "duration", "title", "artist_id")


def actions_table_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the table that records the latest upsert's action for each key."""
    key = table.key[0]
    return TableSpec(
        f"{table.name}_actions", {key: table.types[key], "action": "string"}
    )


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return one row per user, with the attributes from their latest event."""
    users = filter_listener_events(events).select(
        *USERS.columns, F.col("ts").alias("last_ts")
    )
    return first_per_group(
        users, ["user_id"], [F.desc(name) for name in USER_DEDUP_ORDER]
    )


def deduplicate_songs(catalogue: DataFrame) -> DataFrame:
    """Keep one row per song id, preferring the latest year, then the longest duration."""
    songs = catalogue.select(*SONGS.columns).dropna(subset="song_id")
    return first_per_group(
        songs, ["song_id"], [F.desc(name) for name in SONG_DEDUP_ORDER]
    )


def deduplicate_artists(catalogue: DataFrame) -> DataFrame:
    """Keep one row per artist id, using the most frequent set of attributes across its songs."""
    variant_counts = count_duplicates(
        star.select_artist_columns(catalogue).dropna(subset="artist_id"), "votes"
    )
    order_by = [F.desc("votes"), *order_nulls_last(*ARTISTS.columns[1:])]
    return first_per_group(variant_counts, ["artist_id"], order_by).drop("votes")


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert a log delivery into current_users. Late-arriving events never overwrite newer state."""
    is_newer = _struct_from_alias("new", USER_DEDUP_ORDER) > _struct_from_alias(
        "old", USER_DEDUP_ORDER
    )
    return upsert(
        warehouse, CURRENT_USERS, get_latest_users(events), USERS.columns[1:], is_newer
    )


def upsert_songs(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Upsert a catalogue delivery into current_songs, overwriting all columns of matched rows."""
    return upsert(
        warehouse, CURRENT_SONGS, deduplicate_songs(catalogue), SONGS.columns[1:]
    )


def upsert_artists(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Upsert a catalogue delivery into current_artists, overwriting all columns of matched rows."""
    return upsert(
        warehouse, CURRENT_ARTISTS, deduplicate_artists(catalogue), ARTISTS.columns[1:]
    )


def upsert(
    warehouse: Warehouse,
    table: TableSpec,
    source_df: DataFrame,
    attributes: list[str],
    update_condition: Column | None = None,
) -> DataFrame:
    """Upsert ``source_df``, which must have one row per key, into ``table``.

    ``update_condition`` compares the aliases ``new`` and ``old``; by default a row is updated if
    any of ``attributes`` differs. Returns each written key with its ``action``: 'inserted',
    'updated' if one of ``attributes`` changed, or else 'unchanged'. The result is read from the
    ``actions_table_spec`` table, so it is only valid until the next upsert.
    """
    warehouse.create(table)
    key = table.key[0]
    is_new = F.col("old._stored").isNull()
    is_changed = ~_struct_from_alias("new", attributes).eqNullSafe(
        _struct_from_alias("old", attributes)
    )
    action = (
        F.when(is_new, "inserted").when(is_changed, "updated").otherwise("unchanged")
    )
    target_df = warehouse.read(table).withColumn("_stored", F.lit(True)).alias("old")
    with ScratchSpace(warehouse.spark) as scratch:
        changes = scratch.store(
            source_df.alias("new")
            .join(target_df, F.col(f"new.{key}") == F.col(f"old.{key}"), "left")
            .filter(
                is_new | (is_changed if update_condition is None else update_condition)
            )
            .select("new.*", action.alias("action"))
        )
        warehouse.upsert(table, changes)
        warehouse.replace_load(actions_table_spec(table), changes, LATEST_LOAD)
    return warehouse.read(actions_table_spec(table))


def with_actions(dimension_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the upsert ``action`` to each dimension row, defaulting to 'unchanged'."""
    return dimension_df.join(changes, changes.columns[0], "left").fillna(
        {"action": "unchanged"}
    )


def merge_time(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> None:
    """Append the start times in ``events`` that are missing from the time dimension."""
    warehouse.create(TIME)
    warehouse.append(TIME, get_missing_time_rows(events, warehouse.read(TIME)), load_id)


def get_missing_time_rows(events: DataFrame, time_df: DataFrame) -> DataFrame:
    """Return the rows missing from ``time_df`` for ``events``, scanning only the events' days."""
    existing_times = time_df.filter(
        start_time_day_filter(get_event_days(events))
    ).select("start_time")
    missing_times = (
        star.get_distinct_event_times(events)
        .dropna()
        .join(existing_times, "start_time", "left_anti")
    )
    return star.with_calendar_fields(missing_times)


def _struct_from_alias(alias: str, columns: tuple[str, ...] | list[str]) -> Column:
    return F.struct(*(F.col(f"{alias}.{name}") for name in columns))
