"""Tests for fact compaction, delivery withdrawal, the dashboard and anonymous event attribution."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from playmart.analytics import dashboard
from playmart.incremental.withdrawal import UnknownDeliveryError, withdraw_delivery
from playmart.plans import etl, star
from playmart.quality.attribution import MAX_GAP_MS, attribute_anonymous_events
from playmart.tables import Warehouse
from playmart.tables.schema import (
    CORE_TABLES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    USERS,
)
from tests.support import (
    DAY,
    T0,
    InjectedFailure,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    frame,
    make_song_play,
    make_song,
    play,
    simulate_restart,
    make_songs_df,
)


def create_loaded_warehouse(
    spark, deliveries: dict[str, tuple[list, list]]
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    for load_id, (events, songs) in deliveries.items():
        warehouse.append(STAGING_EVENTS, make_events_df(spark, events), load_id)
        warehouse.append(STAGING_SONGS, make_songs_df(spark, songs), load_id)
    etl.populate_star(warehouse, *map(warehouse.read, STAGING_TABLES))
    return warehouse


def test_compaction_is_crash_safe_and_restores_file_layout(spark, warehouse):
    table = replace(SONGPLAYS, max_file_rows=40)
    for n in range(2):
        plays = [
            play(user_id="hot" if i % 3 else str(i), ts=T0 - i * DAY + n)
            for i in range(60)
        ]
        warehouse.append(
            table,
            star.build_songplays(
                make_events_df(spark, plays), make_songs_df(spark, [])
            ),
        )
    warehouse.retract(table, frame(spark, songplay_id=[120]), "fix")
    rows_before = to_multiset(warehouse.read(table))
    for method in ("_write", "_write_load"):
        with crashing_after(method, table), pytest.raises(InjectedFailure):
            warehouse.compact(table)
        assert (
            to_multiset(warehouse.read(table))
            == to_multiset(simulate_restart(warehouse).read(table))
            == rows_before
        )
    warehouse.compact(table)

    paths = sorted(
        Path(warehouse.folder_of(table).path.removeprefix("file:")).rglob("*.parquet")
    )
    rows_per_file = [pq.read_table(path).to_pylist() for path in paths]
    sort_keys = [
        (row["user_id"], row["start_time"]) for rows in rows_per_file for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 119
    assert len(rows_per_file) <= 6 and max(map(len, rows_per_file)) <= 40
    restarted = simulate_restart(warehouse)
    restarted.compact(table)
    assert {
        Path(urlparse(uri).path) for uri in list_data_files(restarted, table)
    } >= set(paths)
    assert to_multiset(restarted.read(table)) == rows_before
    restarted.append(table, restarted.read(table).limit(1), "next")
    assert to_multiset(restarted.read_load(table, "next"), "songplay_id") == {(121,): 1}


def test_withdrawal_is_crash_safe_and_preserves_unaffected_fact_ids(spark):
    good_deliveries = {
        "first": (
            [
                make_song_play("kept"),
                make_song_play("orphaned"),
                make_song_play("reissued"),
            ],
            [make_song("kept", "k")],
        ),
        "last": ([make_song_play("kept", user_id="3")], [make_song("reissued", "r")]),
    }
    bad_delivery = (
        [
            make_song_play("kept"),
            make_song_play("kept", user_id="2", ts=T0 + DAY),
            play(user_id=None, ts=None),
        ],
        [
            make_song("kept", "k"),
            make_song("orphaned", "o", artist_id=None),
            make_song("reissued", "r2"),
        ],
    )
    warehouse, expected = create_loaded_warehouse(
        spark, {**good_deliveries, "bad": bad_delivery}
    ), create_loaded_warehouse(spark, good_deliveries)
    facts_before = to_multiset(warehouse.read(SONGPLAYS))
    for method, table in (
        ("append", SONGPLAYS),
        ("delete", USERS),
        ("empty_load", STAGING_EVENTS),
    ):
        with crashing_after(method, table), pytest.raises(InjectedFailure):
            withdraw_delivery(warehouse, "bad")
    withdraw_delivery(simulate_restart(warehouse), "bad")

    warehouse = simulate_restart(warehouse)
    for table in CORE_TABLES:
        columns = [name for name in table.columns if name != table.identity]
        assert to_multiset(warehouse.read(table), *columns) == to_multiset(
            expected.read(table), *columns
        )
    (new_fact,) = to_multiset(warehouse.read(SONGPLAYS)) - facts_before
    assert new_fact[0] > facts_before.total() and new_fact[4:6] == (None, None)
    files_before = [list_data_files(warehouse, table) for table in CORE_TABLES]
    withdraw_delivery(warehouse, "bad")
    assert [list_data_files(warehouse, table) for table in CORE_TABLES] == files_before


def test_withdraws_compacted_delivery_and_rejects_unknown_delivery(spark, warehouse):
    for load_id in "ab":
        warehouse.append(
            STAGING_EVENTS, make_events_df(spark, [play(user_id=load_id)]), load_id
        )
    warehouse.compact(STAGING_EVENTS)
    with pytest.raises(UnknownDeliveryError, match="no load"):
        withdraw_delivery(warehouse, "c")
    withdraw_delivery(warehouse, "a")
    assert to_multiset(warehouse.read(STAGING_EVENTS), "user_id") == {("b",): 1}
    assert warehouse.read(USERS).isEmpty()


def test_dashboard_refresh_is_idempotent_and_does_not_need_staging_tables(spark):
    plays = [play(), play(user_id=""), play(level=None), play(ts=T0 + 7 * DAY)]
    warehouse = create_loaded_warehouse(
        spark, {"only": ([*plays, play(ts=T0 + 21 * DAY)], [])}
    )
    warehouse.drop(*STAGING_TABLES)
    for _ in range(2):
        dashboard.refresh_dashboard(warehouse)
    level_panel_df = (
        warehouse.read(dashboard.DASHBOARD).filter("panel = 'level'").drop("panel")
    )
    assert to_multiset(level_panel_df) == Counter(
        [
            (date(2020, 11, 30), "free", 2, 1, 2 / 3, 0),
            (date(2020, 11, 30), None, 1, 1, 1 / 3, 0),
            (date(2020, 12, 7), "free", 1, 1, 1.0, 2),
            (date(2020, 12, 21), "free", 1, 1, 1.0, 0),
        ]
    )


def test_anonymous_events_are_attributed_to_nearest_user_within_max_gap(spark):
    max_ts = 2**63 - 1
    identified_events = [
        ("b", T0),
        ("a", T0),
        (" ", T0 + 10),
        ("z", max_ts),
        ("y", None),
    ]
    attribution_by_ts = {
        T0 - MAX_GAP_MS - 1: (None, None),
        T0 - MAX_GAP_MS: ("a", MAX_GAP_MS),
        T0: ("a", 0),
        T0 + 4: ("a", -4),
        T0 + 5: (" ", 5),
        T0 + 10 + MAX_GAP_MS: (" ", -MAX_GAP_MS),
        T0 + 11 + MAX_GAP_MS: (None, None),
        max_ts - 1: ("z", 1),
        -max_ts - 1: (None, None),
        None: (None, None),
    }
    events = [play(user_id=user_id, ts=ts) for user_id, ts in identified_events]
    events += [
        play(user_id=user_id, ts=ts)
        for ts in attribution_by_ts
        for user_id in ("", None)
    ]
    events += [play(user_id=user_id, session_id=None, ts=1) for user_id in ("", "x")]
    resolved_df = attribute_anonymous_events(make_events_df(spark, events))
    expected = {
        (ts, *attribution): 2 for ts, attribution in attribution_by_ts.items()
    } | {(1, None, None): 1}
    assert to_multiset(resolved_df, "ts", "resolved_user_id", "gap_ms") == expected
