"""Tests for the ETL entry points: failure handling, resuming, schema reset and full refresh."""

from __future__ import annotations

import json
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from playmart.analytics import jobs as reports
from playmart.plans import etl, star
from playmart.sources.dataset import RawSource
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import (
    CORE_TABLES,
    LOAD_HISTORY,
    REJECTED_LOG_LINES,
    STAGING_EVENTS,
    USERS,
)
from tests.odd_data import LOG_PATHS
from tests.support import (
    InjectedFailure,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    frame,
    physical_plan,
    play,
    simulate_restart,
)

CORE_TABLE_NAMES = [table.name for table in CORE_TABLES]
EXPECTED_ROW_COUNTS = dict(zip(CORE_TABLE_NAMES, [2, 1, 1, 2, 1, 1, 2]))


@pytest.fixture
def delivery(tmp_path) -> RawSource:
    play_event = {
        "page": "NextSong",
        "ts": 1000,
        "userId": 1,
        "song": "A",
        "artist": "B",
        "length": 9,
    }
    # The last log line is corrupt on purpose.
    (tmp_path / "log.json").write_text(
        f'{json.dumps(play_event)}\n{{"ts": 5000}}\noops\n'
    )
    (tmp_path / "song.json").write_text(
        '{"song_id": "S", "title": "A", "artist_name": "B", "duration": 9}'
    )
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": LOG_PATHS}))
    return RawSource(f"{tmp_path}/log", LOG_PATHS, f"{tmp_path}/song")


def sizes(warehouse: Warehouse) -> dict[str, int]:
    return dict(etl.count_table_rows(warehouse, CORE_TABLES).collect())


def test_crashed_load_resumes_from_warehouse_files_alone(spark, warehouse, delivery):
    with crashing_after("adopt", USERS), pytest.raises(InjectedFailure):
        etl.run_etl(warehouse, delivery, "day-1")
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS | {
        "songs": 0,
        "artists": 0,
        "time": 0,
    }

    restarted = Warehouse(spark, f"{warehouse.database}_restarted", warehouse.location)
    assert etl.run_etl(restarted, delivery, "day-1") == ["songs", "artists", "time"]
    files_before = [
        list_data_files(restarted, table) for table in (*CORE_TABLES, LOAD_HISTORY)
    ]
    assert etl.run_etl(restarted, delivery, "day-1") == []
    assert files_before == [
        list_data_files(restarted, table) for table in (*CORE_TABLES, LOAD_HISTORY)
    ]
    assert sizes(restarted) == EXPECTED_ROW_COUNTS
    run_numbers = dict(
        restarted.read(LOAD_HISTORY).select("table_name", "run_no").collect()
    )
    assert [run_numbers[name] for name in CORE_TABLE_NAMES[:3]] == [1, 1, 1]
    assert (
        run_numbers["songs"]
        == run_numbers["artists"]
        == run_numbers["time"]
        > run_numbers["users"]
        >= 1
    )


def test_table_failure_prevents_later_tables_from_committing(warehouse, delivery):
    with mock.patch.object(
        star, "build_songs", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        etl.run_etl(warehouse, delivery)
    assert sizes(warehouse) == EXPECTED_ROW_COUNTS | {
        "songs": 0,
        "artists": 0,
        "time": 0,
    }


def test_reset_schema_empties_only_core_tables(spark, warehouse, delivery, tmp_path):
    other_table = TableSpec("other", {"k": "bigint"})
    warehouse.append(other_table, frame(spark, k=[1]))
    etl.load_staging(warehouse, delivery, "day-1")
    etl.reset_schema(warehouse)
    etl.reset_schema(warehouse)
    assert sizes(warehouse) == dict.fromkeys(CORE_TABLE_NAMES, 0)
    assert (
        warehouse.read(other_table).count()
        == warehouse.read(REJECTED_LOG_LINES).count()
        == 1
    )

    (tmp_path / "log.json").write_text('{"ts": 1}')
    etl.load_staging(warehouse, delivery, "day-1")
    assert warehouse.read(STAGING_EVENTS).count() == 1
    assert warehouse.read(REJECTED_LOG_LINES).isEmpty()


def test_full_refresh_with_missing_source_path_preserves_data(
    spark, warehouse, delivery
):
    warehouse.append(STAGING_EVENTS, make_events_df(spark, [play()]))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        etl.full_refresh(
            warehouse, replace(delivery, song_prefix=f"{delivery.song_prefix}s")
        )
    assert warehouse.read(STAGING_EVENTS).count() == 1


def test_load_reset_and_reload_work_across_restarts(warehouse, delivery):
    etl.run_etl(warehouse, delivery, "first")
    etl.reset_schema(simulate_restart(warehouse))
    assert sizes(simulate_restart(warehouse)) == dict.fromkeys(CORE_TABLE_NAMES, 0)
    etl.run_etl(simulate_restart(warehouse), delivery, "first")
    assert sizes(simulate_restart(warehouse)) == EXPECTED_ROW_COUNTS
    etl.full_refresh(simulate_restart(warehouse), delivery)
    assert sizes(simulate_restart(warehouse)) == EXPECTED_ROW_COUNTS


def test_warehouse_reports_read_fact_table_instead_of_staging_events(
    spark, warehouse, delivery
):
    etl.run_etl(warehouse, delivery)
    for report in (reports.top_songs, reports.plays_by_release_decade):
        plan = physical_plan(report(spark, warehouse.location))
        assert ".songplays[" in plan and "staging_events" not in plan
    assert to_multiset(reports.top_songs(spark, warehouse.location), "song_id") == {
        ("S",): 1
    }
