"""Test streaming jobs against batch SQL results, with out-of-order input, failures and restarts."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart import crosscheck
from playmart.plans import etl
from playmart.sources.dataset import Dataset
from playmart.streaming import counters, ingest, journeys
from playmart.tables.schema import REJECTED_LOG_LINES, STAGING_EVENTS
from tests.odd_data import LOG_PATHS
from tests.support import (
    DAY,
    MINUTE,
    T0,
    make_arrow_table,
    assert_same_table,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    play,
    simulate_restart,
    run_sql,
)

# Each value is (stream function, target table, reference SQL name, write method to fail after).
STREAMS = {
    "dedupe": (
        ingest.dedupe_events,
        ingest.DISTINCT_EVENTS,
        "stream_dedupe_events",
        "append",
    ),
    "hourly": (
        counters.hourly_activity,
        counters.HOURLY_ACTIVITY,
        "stream_hourly_activity",
        "upsert",
    ),
    "users": (
        counters.current_users,
        counters.LIVE_USERS,
        "stream_current_users",
        "upsert",
    ),
    "trending": (
        counters.trending_songs,
        counters.TRENDING_SONGS,
        "stream_trending_songs",
        "upsert",
    ),
    "visits": (journeys.user_visits, journeys.VISITS, "stream_user_sessions", "upsert"),
    "upgrades": (
        journeys.upgrade_attribution,
        journeys.UPGRADE_ATTRIBUTIONS,
        "stream_upgrade_attribution",
        "upsert",
    ),
}


def feed_with_injected_failure(
    rows: pa.Table, input_dir: Path, start_query: Callable, method: str, table
) -> None:
    """Stream ``rows`` as three files. The second batch fails after its write and is replayed."""
    indices = list(range(rows.num_rows))
    random.Random(3).shuffle(indices)
    input_dir.mkdir()
    for i in range(2):
        pq.write_table(rows.take(indices[i::3]), input_dir / f"{i}.parquet")
    with crashing_after(method, table, calls=2), pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    pq.write_table(rows.take(indices[2::3]), input_dir / "2.parquet")
    start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart(
    spark, warehouse, odd_dir, tmp_path, name
):
    start_stream, table, sql_name, method = STREAMS[name]
    sources = (
        ["staging_events", "next_events"] if name == "dedupe" else ["staging_events"]
    )
    rows = pa.concat_tables(
        pq.read_table(f"{odd_dir}/{source}.parquet") for source in sources
    )
    dataset = Dataset(spark, str(tmp_path))

    def start_query():
        return start_stream(warehouse, dataset.stream_events(files_per_batch=1))

    feed_with_injected_failure(
        rows, tmp_path / "staging_events.parquet", start_query, method, table
    )
    assert_same_table(
        warehouse.read(table).toArrow(),
        run_sql(crosscheck.load_statement(sql_name), odd_dir),
    )


def test_log_files_are_ingested_exactly_once_regardless_of_age(
    spark, warehouse, tmp_path
):
    def write_file(name: str, text: str) -> None:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_ingest() -> None:
        ingest.ingest_log_files(
            warehouse, f"{tmp_path}/log", LOG_PATHS
        ).awaitTermination()

    # The "oops" line is intentionally malformed.
    write_file("log/2021/a.json", '{"ts": 1, "page": "NextSong"}\n\noops\n{"ts": 2}\n')
    with crashing_after("replace_load", REJECTED_LOG_LINES), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    write_file("log_retry/b.json", '{"ts": 2}\n')
    os.utime(tmp_path / "log_retry/b.json", (T0 / 1000, T0 / 1000))
    write_file("other/c.json", '{"ts": 3}\n')
    run_ingest()
    run_ingest()
    summary_df = ingest.summarize_ingested_files(warehouse).drop("file_path")
    assert to_multiset(summary_df) == {(2, 1, 1, 1, 2): 1, (1, 0, 0, 2, 2): 1}
    assert to_multiset(warehouse.read(REJECTED_LOG_LINES), "line_no") == {(3,): 1}


def test_running_stream_ingests_new_files_including_hidden_files(
    spark, warehouse, tmp_path
):
    query = ingest.ingest_log_files(
        warehouse, f"{tmp_path}/log", LOG_PATHS, interval="1 second"
    )

    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    try:
        wait_until(lambda: query.lastProgress)
        (tmp_path / "log").mkdir()
        for ts, name in enumerate(("a.json", "_late.json"), start=1):
            (tmp_path / "incoming").write_text(f'{{"ts": {ts}}}\n')
            (tmp_path / "incoming").rename(tmp_path / "log" / name)
            wait_until(
                lambda n_files=ts: len(warehouse.commits(STAGING_EVENTS)) == n_files
            )
    finally:
        query.stop()
    assert to_multiset(warehouse.read(STAGING_EVENTS), "ts") == {(1,): 1, (2,): 1}


@pytest.mark.parametrize("same_process", [True, False])
def test_stream_reprocesses_all_input_after_schema_reset(
    spark, warehouse, odd_dir, same_process
):
    def get_warehouse():
        return warehouse if same_process else simulate_restart(warehouse)

    def run_ingest():
        lines_df = Dataset(spark, odd_dir).archive.stream_lines(spark, "log_data", 1)
        ingest.ingest_log(get_warehouse(), lines_df, LOG_PATHS).awaitTermination()
        return to_multiset(ingest.summarize_ingested_files(get_warehouse()))

    first_summary = run_ingest()
    etl.reset_schema(get_warehouse())
    assert first_summary and run_ingest() == first_summary == run_ingest()


def test_late_event_merges_visits_without_rewriting_other_weeks(spark, warehouse):
    def load_events(load_id: str, *minutes: int) -> None:
        journeys.upsert_visits(
            warehouse,
            make_events_df(spark, [play(ts=T0 + m * MINUTE) for m in minutes]),
            load_id,
        )

    warehouse.create(journeys.VISITS)
    old_offset = -30 * DAY // MINUTE
    load_events("first", old_offset, 0, 60, 91)
    oldest_file = min(list_data_files(warehouse, journeys.VISITS))
    load_events("second", 30)
    visits = to_multiset(warehouse.read(journeys.VISITS), "start_ts", "n_events")
    assert visits == {
        (T0 + old_offset * MINUTE, 1): 1,
        (T0, 3): 1,
        (T0 + 91 * MINUTE, 1): 1,
    }
    assert oldest_file in list_data_files(warehouse, journeys.VISITS)


def test_events_with_out_of_range_timestamps_are_counted_separately(
    spark, warehouse, tmp_path
):
    plays = [play(ts=ts, artist="Ann", song="A") for ts in (T0, 2**62, -(2**62), None)]
    make_events_df(spark, plays).write.parquet(f"{tmp_path}/staging_events.parquet")
    for start_stream in (counters.hourly_activity, counters.trending_songs):
        start_stream(
            warehouse, Dataset(spark, str(tmp_path)).stream_events()
        ).awaitTermination()
    assert to_multiset(warehouse.read(counters.HOURLY_ACTIVITY), "n_events") == {
        (1,): 1
    }
    assert to_multiset(warehouse.read(counters.UNTIMED_ACTIVITY), "n_events") == {
        (2,): 1
    }
    assert to_multiset(
        warehouse.read(counters.SLIDE_PLAYS).filter("slide IS NULL"), "n_plays"
    ) == {(2,): 1}


def test_long_stream_bounds_partition_count_and_deduplicates_across_batches(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "staging_events.parquet"
    landing_dir.mkdir()
    for n in range(20):
        batch = make_arrow_table(STAGING_EVENTS, [play(), play(ts=T0 + n * DAY)])
        pq.write_table(batch, landing_dir / f"{n}.parquet")
    events_df = Dataset(spark, str(tmp_path)).stream_events(files_per_batch=1)
    ingest.dedupe_events(warehouse, events_df).awaitTermination()
    timestamps = to_multiset(warehouse.read(ingest.DISTINCT_EVENTS), "ts")
    assert timestamps == {(T0 + n * DAY,): 1 for n in range(20)}
    assert len(warehouse.folders(ingest.DISTINCT_EVENTS)) <= 6
