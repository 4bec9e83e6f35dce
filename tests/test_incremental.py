"""Tests for incremental loads: idempotency, crash recovery and late-arriving data."""

from __future__ import annotations

import importlib
import os
import pkgutil
from collections import Counter
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

import playmart
from playmart.incremental import (
    daily_summary,
    deliveries,
    dimensions,
    facts,
    level_history,
    retention,
)
from playmart.plans import etl, layouts, star
from playmart.tables import TableSpec
from playmart.tables.schema import (
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
)
from tests.support import (
    DAY,
    HOUR,
    T0,
    InjectedFailure,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    frame,
    physical_plan,
    play,
    settings,
    make_songs_df,
)


def song(title: str, song_id: str | None) -> dict:
    return {"song_id": song_id, "title": title, "artist_name": "Ann", "duration": 200.0}


def make_titled_play(title: str, **values) -> dict:
    return play(song=title, artist="Ann", length=200.0, **values)


def populate_warehouse(warehouse, plays: list[dict], songs: list[dict]) -> None:
    events_df = make_events_df(warehouse.spark, plays)
    songs_df = make_songs_df(warehouse.spark, songs)
    warehouse.append(STAGING_EVENTS, events_df)
    warehouse.append(STAGING_SONGS, songs_df)
    etl.load_songplays(warehouse, events_df, songs_df)


def test_merge_songplays_is_idempotent_after_crash_and_redelivery(spark, warehouse):
    populate_warehouse(warehouse, [make_titled_play("A")], [song("A", "S1")])
    late_play = make_titled_play("A", ts=T0 - 900 * DAY)
    delivery_df = make_events_df(
        spark,
        [make_titled_play("A"), late_play, late_play, make_titled_play("A", ts=None)],
    )
    with crashing_after("append", STAGING_EVENTS), pytest.raises(InjectedFailure):
        facts.merge_songplays(warehouse, delivery_df, "day-2")
    for load_id in ("day-2", "day-2", "day-2-resent"):
        facts.merge_songplays(warehouse, delivery_df, load_id)
    assert sorted(
        to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "song_id").items()
    ) == [
        ((1, "S1"), 1),
        ((2, "S1"), 1),
    ]
    assert warehouse.read(REJECTED_PLAYS).count() == 1


def test_rematch_replaces_only_newly_matched_facts(spark, warehouse):
    """All five plays produce the same fact columns, so the rematch must rely on row counts."""
    plays = [
        make_titled_play(title) for title in ("Known", "No id", "Late", "Late", "Never")
    ]
    populate_warehouse(warehouse, plays, [song("Known", "S1"), song("No id", None)])
    already_matched = to_multiset(warehouse.read(SONGPLAYS).filter("song_id = 'S1'"))
    late_songs_df = make_songs_df(
        spark,
        [
            song("Late", "S2"),
            song("Late", "S3"),
            song("Known", "S4"),
            song("No id", "S5"),
        ],
    )

    for crash_point in [
        ("replace_load", facts.SUPERSEDED_FACTS),
        ("append", SONGPLAYS),
        ("retract", SONGPLAYS),
    ]:
        with crashing_after(*crash_point), pytest.raises(InjectedFailure):
            facts.rematch_late_catalog(warehouse, late_songs_df, "songs-2")
    for load_id in ("songs-2", "songs-2", "songs-2-resent"):
        facts.rematch_late_catalog(warehouse, late_songs_df, load_id)

    songplays_df = warehouse.read(SONGPLAYS)
    assert to_multiset(songplays_df, "song_id") == {
        ("S1",): 1,
        ("S2",): 2,
        ("S3",): 2,
        (None,): 2,
    }
    assert len(to_multiset(songplays_df, "songplay_id")) == 7
    assert to_multiset(songplays_df.filter("song_id = 'S1'")) == already_matched


def test_rematch_ignores_facts_superseded_by_same_load_id_before_reset(
    spark, warehouse
):
    warehouse.append(facts.SUPERSEDED_FACTS, frame(spark, songplay_id=[1]), "songs-2")
    populate_warehouse(warehouse, [make_titled_play("Known")], [song("Known", "S1")])
    facts.rematch_late_catalog(
        warehouse, make_songs_df(spark, [song("Unplayed", "S2")]), "songs-2"
    )
    assert to_multiset(warehouse.read(SONGPLAYS), "songplay_id", "song_id") == {
        (1, "S1"): 1
    }


def test_daily_export_preserves_other_partitions_and_is_idempotent(spark, warehouse):
    def build_facts_for_days(*days: int):
        events_df = make_events_df(spark, [play(ts=T0 + day * DAY) for day in days])
        return star.build_songplays(events_df, make_songs_df(spark, []))

    facts.export_by_day(warehouse, build_facts_for_days(0, 1), "first")
    first_day_files = {
        path
        for path in list_data_files(warehouse, facts.DAILY_EXPORT)
        if "2020-12-01" in path
    }
    for _ in range(2):
        rewritten_dates = facts.export_by_day(
            warehouse, build_facts_for_days(1, 2), "second"
        )
    assert sorted(rewritten_dates) == [date(2020, 12, 2), date(2020, 12, 3)]
    assert first_day_files and first_day_files < list_data_files(
        warehouse, facts.DAILY_EXPORT
    )
    assert sorted(
        to_multiset(warehouse.scan(facts.DAILY_EXPORT), "play_date").values()
    ) == [1, 1, 2]


def test_upsert_users_ignores_stale_events_and_is_idempotent(spark, warehouse):
    dimensions.upsert_users(
        warehouse, make_events_df(spark, [play(user_id=u, level="paid") for u in "123"])
    )
    delivery_df = make_events_df(
        spark,
        [
            play(user_id="1", level="free", ts=T0 - 1),
            play(user_id="2", level="free", ts=T0 + 1),
            play(user_id="3", level="paid", ts=T0 + 1),
            play(user_id="4", level=None),
        ],
    )
    actions = dict(dimensions.upsert_users(warehouse, delivery_df).collect())
    assert actions == {"2": "updated", "3": "unchanged", "4": "inserted"}
    files_before = list_data_files(warehouse, dimensions.CURRENT_USERS)
    assert dimensions.upsert_users(warehouse, delivery_df).isEmpty()
    assert files_before == list_data_files(warehouse, dimensions.CURRENT_USERS)
    assert to_multiset(
        warehouse.read(dimensions.CURRENT_USERS), "user_id", "level", "last_ts"
    ) == Counter(
        [
            ("1", "paid", T0),
            ("2", "free", T0 + 1),
            ("3", "paid", T0 + 1),
            ("4", None, T0),
        ]
    )


@pytest.mark.parametrize("upsert", [dimensions.upsert_songs, dimensions.upsert_artists])
def test_catalog_upsert_is_idempotent(spark, warehouse, upsert):
    songs_df = make_songs_df(
        spark, [{"song_id": "S", "artist_id": "R", "duration": float("nan")}]
    )
    assert to_multiset(upsert(warehouse, songs_df), "action") == {("inserted",): 1}
    assert upsert(warehouse, songs_df).isEmpty()


def test_merge_time_is_idempotent(spark, warehouse):
    events_df = make_events_df(
        spark, [play(), play(ts=T0 + 999), play(ts=T0 + 1000), play(ts=None)]
    )
    dimensions.merge_time(warehouse, events_df)
    dimensions.merge_time(warehouse, events_df)
    assert warehouse.read(TIME).count() == 2


def test_late_events_split_and_remerge_level_history_periods(spark, warehouse):
    def merge_and_get_periods(*observations: tuple[int, str]) -> list[tuple]:
        events_df = make_events_df(
            spark, [play(ts=hour * HOUR, level=level) for hour, level in observations]
        )
        level_history.merge_level_history(warehouse, events_df)
        periods = (
            warehouse.read(level_history.LEVEL_HISTORY).orderBy("version").collect()
        )
        return [
            (p.level, p.valid_from // HOUR, p.valid_to and p.valid_to // HOUR)
            for p in periods
        ]

    assert merge_and_get_periods((1, "paid"), (5, "paid"), (9, "paid")) == [
        ("paid", 1, None)
    ]
    assert merge_and_get_periods((3, "free")) == [
        ("paid", 1, 3),
        ("free", 3, 5),
        ("paid", 5, None),
    ]
    assert merge_and_get_periods((3, "paid"), (10, "paid")) == [("paid", 1, None)]


def test_daily_summary_refresh_rewrites_only_affected_partitions(spark, warehouse):
    table = daily_summary.DAILY_SUMMARY
    history_df = make_events_df(
        spark, [play(length=1.0), play(ts=T0 + DAY, length=2.0)]
    )
    delivery_df = make_events_df(
        spark, [play(ts=T0 + DAY, length=2.0), play(ts=T0 + DAY + 1, length=4.0)]
    )
    daily_summary.refresh_daily_summary(warehouse, history_df)
    first_day_files = {
        path for path in list_data_files(warehouse, table) if "2020-12-01" in path
    }
    for _ in range(2):
        daily_summary.refresh_daily_summary(warehouse, delivery_df, history_df)
    assert first_day_files and first_day_files < list_data_files(warehouse, table)
    assert to_multiset(
        warehouse.read(table), "n_plays", "n_users", "play_seconds"
    ) == Counter([(1, 1, 1.0), (2, 1, 6.0)])


def test_user_erasure_recovers_from_crash_and_never_reuses_ids(spark, warehouse):
    populate_warehouse(
        warehouse, [play(user_id="stays", ts=T0 + DAY), play(user_id="")], []
    )
    populate_warehouse(
        warehouse, [play(user_id="gone"), play(user_id="gone", ts=None)], []
    )
    retained_facts = to_multiset(warehouse.read(SONGPLAYS).filter("user_id != 'gone'"))

    def erase_inactive_users() -> None:
        inactive_df = retention.find_inactive_users(
            warehouse.read(STAGING_EVENTS), T0 + 1
        )
        retention.erase_users(warehouse, inactive_df)

    with crashing_after("delete", SONGPLAYS), pytest.raises(InjectedFailure):
        erase_inactive_users()
    erase_inactive_users()
    assert to_multiset(warehouse.read(SONGPLAYS)) == retained_facts
    assert to_multiset(warehouse.read(STAGING_EVENTS), "user_id") == {
        ("stays",): 1,
        ("",): 1,
    }
    assert warehouse.read(REJECTED_PLAYS).isEmpty()
    populate_warehouse(warehouse, [play(user_id="new")], [])
    assert to_multiset(
        warehouse.read(SONGPLAYS).filter("user_id = 'new'"), "songplay_id"
    ) == {(4,): 1}


def test_user_without_valid_timestamp_is_not_inactive(spark):
    last_seen = {"unknown": None, "absurd": -(2**62), "old": T0}
    events = [play(user_id=user, ts=ts) for user, ts in last_seen.items()]
    assert to_multiset(
        retention.find_inactive_users(make_events_df(spark, events), T0 + 1)
    ) == {("old",): 1}


def test_pii_tables_include_every_table_with_user_id():
    modules = pkgutil.walk_packages(playmart.__path__, "playmart.")
    namespaces = (
        vars(importlib.import_module(m.name))
        for m in modules
        if "__main__" not in m.name
    )
    tables = [
        value
        for namespace in namespaces
        for value in namespace.values()
        if isinstance(value, TableSpec)
    ]
    tables_with_user_id = {table.name for table in tables if "user_id" in table.columns}
    assert tables_with_user_id <= {table.name for table in retention.PII_TABLES}


def test_erasure_covers_superseded_revisions_and_nested_partitions(spark, warehouse):
    for ts in (T0, T0 + DAY):
        events_df = make_events_df(
            spark, [play(user_id="gone", ts=ts), play(user_id="stays")]
        )
        dimensions.upsert_users(warehouse, events_df)
        songplays_df = star.build_songplays(events_df, make_songs_df(spark, []))
        warehouse.append(layouts.SONGPLAYS_BY_TIME, songplays_df)
    retention.erase_users(warehouse, frame(spark, user_id=["gone"]))
    for table in (dimensions.CURRENT_USERS, layouts.SONGPLAYS_BY_TIME):
        on_disk_df = spark.read.parquet(warehouse.folder_of(table).path)
        assert set(to_multiset(on_disk_df, "user_id")) == {("stays",)}


def test_upsert_cleans_up_scratch_directories(spark, warehouse):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    dimensions.upsert_users(warehouse, make_events_df(spark, [play()]))
    assert set(os.listdir(checkpoint_dir)) == entries_before


def test_delivery_time_range_is_pushed_down_to_history_scans(spark, warehouse):
    events_df = make_events_df(spark, [play()])
    dimensions.merge_time(warehouse, events_df)
    warehouse.append(
        level_history.LEVEL_OBSERVATIONS,
        level_history.get_level_observations(events_df),
    )
    observations_df = warehouse.read(level_history.LEVEL_OBSERVATIONS)
    spans_df = frame(spark, user_id=["1"], since=[T0], until=[T0 + DAY])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        time_plan = physical_plan(
            dimensions.get_missing_time_rows(events_df, warehouse.read(TIME))
        )
        level_plan = physical_plan(
            level_history.filter_observations_by_spans(observations_df, spans_df)
        )
    assert "GreaterThanOrEqual(start_time,2020-12-01T00:00)" in time_plan
    assert (
        f"GreaterThanOrEqual(ts,{T0})" in level_plan
        and f"LessThanOrEqual(ts,{T0 + DAY})" in level_plan
    )


@given(st.sets(st.integers(-300, 300)))
def test_day_ranges_cover_all_days_within_max_ranges(days):
    ranges = deliveries.build_day_ranges(days)
    covered_days = {day for first, last in ranges for day in range(first, last + 1)}
    assert days <= covered_days and len(ranges) <= deliveries.MAX_RANGES
    assert covered_days == days or len(ranges) == deliveries.MAX_RANGES
