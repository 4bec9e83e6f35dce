"""Tests that incremental loads, repairs, replays and withdrawals keep the star schema in sync with staging.

The invalid records are synthetic test data.
"""

from __future__ import annotations

import json
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from playmart.analytics.star_sql import query_star
from playmart.incremental import extension
from playmart.incremental.facts import rematch_late_catalog
from playmart.incremental.repair import repair_star
from playmart.incremental.replay import replay_rejects
from playmart.incremental.withdrawal import withdraw_delivery
from playmart.plans import etl
from playmart.plans.history import StarHistory
from playmart.sources.dataset import RawSource
from playmart.tables import Warehouse
from playmart.tables.schema import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    TIME,
)
from tests.odd_data import LOG_KEYS, LOG_PATHS
from tests.support import (
    DAY,
    T0,
    InjectedFailure,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    make_song_play,
    make_song,
    simulate_restart,
    make_songs_df,
    write,
)

COLUMN_TO_JSON_KEY = dict(zip(STAGING_EVENTS.columns, LOG_KEYS))


def write_raw_files(
    root: Path, name: str, events: list[dict], songs: list[dict]
) -> RawSource:
    lines = (
        json.dumps({COLUMN_TO_JSON_KEY[column]: value for column, value in e.items()})
        for e in events
    )
    write(root, {f"log/{name}": "\n".join(lines), "song/empty": ""})
    write(root, {f"song/{n}/{name}": json.dumps(song) for n, song in enumerate(songs)})
    return RawSource(f"{root}/log", LOG_PATHS, f"{root}/song")


def stage(
    warehouse: Warehouse, load_id: str, events: list[dict], songs: list[dict]
) -> None:
    warehouse.append(STAGING_EVENTS, make_events_df(warehouse.spark, events), load_id)
    warehouse.append(STAGING_SONGS, make_songs_df(warehouse.spark, songs), load_id)


def populate_star_from_staging(
    warehouse: Warehouse, load_id: str | None = None
) -> None:
    etl.populate_star(warehouse, *map(warehouse.read, STAGING_TABLES), load_id)


def list_warehouse_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*.*"))


def forbid_star_repair():
    return mock.patch.object(extension, "repair_star", side_effect=AssertionError)


@given(
    st.lists(st.sampled_from(["stage", "load", "carry"]), max_size=8), st.integers(0, 8)
)
def test_history_without_a_run_matches_never_running_it(steps, withdrawn_id):
    staged = set()
    full_runs = {}
    incremental_loads = set()
    expected = []
    for load_id, step in enumerate(steps):
        staged.add(load_id)
        if step == "load":
            full_runs[load_id] = frozenset(staged)
            expected += [staged - {withdrawn_id}] * (load_id != withdrawn_id)
        elif step == "carry":
            incremental_loads.add(load_id)
            expected[-1:] = [set().union(*expected[-1:], {load_id} - {withdrawn_id})]
    history = StarHistory(
        frozenset(staged), full_runs, frozenset(incremental_loads), frozenset()
    )
    actual = [
        load_ids - {withdrawn_id}
        for load_ids in history.without_runs([withdrawn_id]).results()
    ]
    assert list(filter(None, actual)) == list(filter(None, expected))


def test_load_without_songs_does_not_read_earlier_plays_or_facts(warehouse):
    stage(warehouse, "history", [make_song_play("a")], [make_song("a", "s")])
    populate_star_from_staging(warehouse)
    for uri in list_data_files(warehouse, STAGING_EVENTS) | list_data_files(
        warehouse, SONGPLAYS
    ):
        Path(uri.removeprefix("file:")).write_bytes(b"not Parquet")
    stage(warehouse, "today", [make_song_play("a", ts=T0 + DAY)], [])
    extension.apply_load_to_star(warehouse, "today")
    assert to_multiset(
        warehouse.read_load(SONGPLAYS, "today"), "songplay_id", "song_id"
    ) == {(2, "s"): 1}


def test_late_song_rematch_scans_only_unmatched_plays(spark, warehouse):
    def rematch_songs(*titles: str) -> None:
        songs_df = make_songs_df(spark, [make_song(title, title) for title in titles])
        rematch_late_catalog(warehouse, songs_df, "-".join(titles))

    stage(
        warehouse,
        "log",
        [
            make_song_play("a"),
            make_song_play("b"),
            make_song_play("b"),
            make_song_play("c"),
        ],
        [],
    )
    stage(
        warehouse, "bad", [make_song_play("b", user_id="2")], [make_song("c", "wrong")]
    )
    populate_star_from_staging(warehouse)
    rematch_songs("a")
    withdraw_delivery(warehouse, "bad")
    rematch_songs("c")
    for uri in list_data_files(warehouse, STAGING_EVENTS):
        Path(uri.removeprefix("file:")).write_bytes(b"not Parquet")
    rematch_songs("b", "c")
    assert to_multiset(warehouse.read(SONGPLAYS), "song_id") == {
        ("a",): 1,
        ("b",): 2,
        ("c",): 1,
    }


def test_repair_fixes_surplus_and_missing_rows_and_is_idempotent(spark, warehouse):
    edge_case_song = make_song(
        "b", None, artist_id=None, duration=float("nan"), artist_latitude=-0.0
    )
    plays = [make_song_play("a"), make_song_play("a"), make_song_play("b", level=None)]
    stage(warehouse, "only", plays, [make_song("a", "s"), edge_case_song])
    populate_star_from_staging(warehouse)
    original_facts = to_multiset(warehouse.read(SONGPLAYS))
    populate_star_from_staging(warehouse)
    warehouse.append(SONGS, make_songs_df(spark, [make_song("stray", "x")]))
    warehouse.retract(
        SONGPLAYS, warehouse.read(SONGPLAYS).filter("level IS NULL"), "slip"
    )
    warehouse.drop(TIME)
    assert {
        row[0]: row[1:4] for row in repair_star(warehouse, dry_run=True).collect()
    } == {
        "songplays": (4, 2, 1),
        "users": (4, 2, 0),
        "songs": (5, 3, 0),
        "artists": (4, 2, 0),
        "time": (0, 0, 1),
    }
    for table in (SONGPLAYS, ARTISTS):
        with crashing_after("append", table), pytest.raises(InjectedFailure):
            repair_star(warehouse)
    warehouse = simulate_restart(warehouse)
    repair_star(warehouse)
    assert [warehouse.read(table).count() for table in STAR_TABLES] == [3, 2, 2, 2, 1]
    assert [
        fact[0] for fact in to_multiset(warehouse.read(SONGPLAYS)) - original_facts
    ] == [7]
    files_before = list_warehouse_files(warehouse)
    assert to_multiset(repair_star(warehouse), "n_surplus", "n_missing") == {(0, 0): 5}
    assert list_warehouse_files(warehouse) == files_before
