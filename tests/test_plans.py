"""Test the physical plan properties that jobs rely on to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from playmart.incremental.deliveries import event_day_filter
from playmart.operators.rows import SMALL_REPEAT_COUNT
from playmart.plans import staging, star
from playmart.sources.dataset import Dataset
from tests.support import make_events_df, physical_plan, play, settings, make_songs_df

# Jobs that run as a single lazy plan over the event log.
REPORTS = [
    "active_users_rolling",
    "approx_artist_listeners",
    "artist_catalog_coverage",
    "artist_map_grid",
    "cohort_retention",
    "daily_fact_reconciliation",
    "daily_volume_anomalies",
    "listening_streaks",
    "match_by_name",
    "match_fuzzy_titles",
    "match_nearest_duration",
    "orphan_key_audit",
    "plays_by_level_gender",
    "plays_by_platform",
    "plays_calendar_rollup",
    "primary_key_audit",
    "session_sequence_gaps",
    "session_summary",
    "song_skip_rates",
    "star_denormalized",
    "unmatched_play_reasons",
]
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.maxMetadataStringLength": 2000,
}


@pytest.fixture(autouse=True)
def as_if_inputs_were_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


def test_fact_join_pushes_down_page_filter_and_prunes_columns(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    plan = physical_plan(star.build_songplays(dataset.events, dataset.songs))
    assert "EqualTo(page,NextSong)" in plan
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [10, 5]


@pytest.mark.parametrize("copies", [SMALL_REPEAT_COUNT, SMALL_REPEAT_COUNT + 1])
def test_facts_are_repartitioned_only_for_heavily_duplicated_songs(spark, copies):
    events_df = make_events_df(spark, [play(song="s", artist="a", length=9.0)] * 3)
    songs_df = make_songs_df(
        spark, [{"title": "s", "artist_name": "a", "duration": 9.0}] * copies
    )
    facts_df = star.build_songplays(events_df, songs_df)
    assert ("RoundRobin" in physical_plan(facts_df)) == (copies > SMALL_REPEAT_COUNT)
    assert facts_df.count() == 3 * copies


def test_json_is_parsed_once_without_shuffle(spark, odd_dir):
    delivery = Dataset(spark, odd_dir).delivery()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        parsed_df = staging.parse_log(delivery.log_records(spark), delivery.log_paths)
        plan = physical_plan(parsed_df.filter("verdict = 'good' AND row.ts > 0"))
    assert len(re.findall(r"from_json\(", plan)) == 1 and "Exchange" not in plan
    assert "StringStartsWith(file_path,log_data)" in plan


def test_single_split_archive_is_repartitioned_to_default_parallelism(spark, odd_dir):
    lines_df = Dataset(spark, odd_dir).delivery().log_records(spark)
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_event_day_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = physical_plan(
        Dataset(spark, odd_dir).events.filter(event_day_filter([1, 2]))
    )
    assert "GreaterThanOrEqual(ts,86400000), LessThanOrEqual(ts,259199999)" in plan
