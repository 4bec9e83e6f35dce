"""Tests for the ledger of ingested files. All file contents, valid or corrupt, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from playmart.incremental.delivery_load import merge_delivery
from playmart.operators.rows import create_literal_df
from playmart.plans import ledger, staging
from playmart.sources.dataset import RawSource
from playmart.streaming.ingest import ingest_log_files
from playmart.tables.schema import (
    LOADED_FILES,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.tables.warehouse import FOLDERS_PER_MERGE
from tests.odd_data import LOG_PATHS
from tests.support import (
    InjectedFailure,
    to_multiset,
    crashing_after,
    simulate_restart,
    write,
)


def make_raw_source(root: Path, **options) -> RawSource:
    return RawSource(f"{root}/log", LOG_PATHS, f"{root}/song", **options)


def get_file_statuses(warehouse, prefix: Path, table=STAGING_EVENTS) -> dict[str, str]:
    audit_rows = ledger.audit_files(warehouse, table, str(prefix)).collect()
    return {Path(row.file_path).name: row.status for row in audit_rows}


def get_staged_timestamps(warehouse) -> list[int]:
    return sorted(
        ts for (ts,) in to_multiset(warehouse.read(STAGING_EVENTS), "ts").elements()
    )


def test_batch_and_streaming_loads_share_the_ledger(warehouse, tmp_path):
    write(tmp_path, {"log/a b%.json": '{"ts": 1}'})
    staging.load_log_events(warehouse, make_raw_source(tmp_path))
    write(tmp_path, {"log/_late.json": '{"ts": 2}'})
    restarted = simulate_restart(warehouse)
    ingest_log_files(restarted, f"{tmp_path}/log/", LOG_PATHS).awaitTermination()
    write(tmp_path, {"log_retry/c.json": '{"ts": 3}'})
    for _ in range(2):
        staging.load_log_events(restarted, make_raw_source(tmp_path, only_new=True))
    assert get_staged_timestamps(restarted) == [1, 2, 3]

    restarted.drop(STAGING_EVENTS)
    assert set(get_file_statuses(restarted, tmp_path / "log").values()) == {"waiting"}


def test_files_from_failed_load_remain_pending(warehouse, tmp_path):
    write(tmp_path, {"log/good": '{"ts": 1}', "log/bad": '{"ts": 2}\noops'})
    source = make_raw_source(tmp_path, only_new=True)
    with crashing_after("replace_load", LOADED_FILES["staging_events"]), pytest.raises(
        InjectedFailure
    ):
        staging.load_log_events(warehouse, source)
    staging.load_whole_files(warehouse, source)
    assert get_file_statuses(warehouse, tmp_path / "log") == {
        "good": "loaded",
        "bad": "waiting",
    }
    assert get_staged_timestamps(warehouse) == [1]


def test_ledger_compaction_skips_uncommitted_load(spark, warehouse, tmp_path):
    ledger_table = LOADED_FILES[STAGING_EVENTS.name]

    def record_file(load_id: str, file_name: str) -> None:
        files_df = create_literal_df(
            spark, [(f"file:{tmp_path}/log/{file_name}", 0, None)], ledger_table.types
        )
        ledger.record_ingested_files(warehouse, STAGING_EVENTS, files_df, load_id)

    def commit_load(load_id: str) -> None:
        warehouse.adopt(STAGING_EVENTS, f"{tmp_path}/no-rows", load_id)

    record_file("stopped", "first-attempt")
    days = [f"day-{n}" for n in range(FOLDERS_PER_MERGE + 1)]
    for day in days:
        record_file(day, day)
        commit_load(day)
    record_file("stopped", "second-attempt")
    commit_load("stopped")
    assert len(warehouse.loads(ledger_table)) == 3
    ingested_files = ledger.get_ingested_files(
        simulate_restart(warehouse), STAGING_EVENTS
    ).collect()
    actual = sorted((row.delivery, Path(row.file_path).name) for row in ingested_files)
    assert actual == [*zip(days, days), ("stopped", "second-attempt")]


def test_incremental_merge_skips_already_ingested_files(warehouse, tmp_path):
    play_template = '{"page": "NextSong", "userId": 1, "song": "A", "artist": "B", "length": 9, "ts": %d}'
    write(tmp_path, {"log/old": play_template % 1})
    staging.load_log_events(warehouse, make_raw_source(tmp_path))
    song_json = '{"song_id": "S", "title": "A",\n"artist_name": "B", "duration": 9}'
    write(
        tmp_path,
        {
            "log/old": play_template % 7,
            "log/new": play_template % 2,
            "song/a": song_json,
        },
    )
    merge_delivery(warehouse, make_raw_source(tmp_path, only_new=True), "day-2")
    assert get_staged_timestamps(warehouse) == [1, 2]
    assert to_multiset(warehouse.read(SONGPLAYS), "song_id") == {("S",): 2}
    assert get_file_statuses(warehouse, tmp_path / "log") == {
        "old": "changed",
        "new": "loaded",
    }
    assert get_file_statuses(warehouse, tmp_path / "song", STAGING_SONGS) == {
        "a": "loaded"
    }


def test_archive_source_rejects_only_new_option(tmp_path):
    with pytest.raises(ValueError, match="archive"):
        make_raw_source(tmp_path, song_archive="packed", only_new=True)
