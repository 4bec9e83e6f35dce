"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from playmart.analytics import jobs, sketches
from playmart.crosscheck import expand_dependencies
from tests.support import data_dir, run_sql, to_tuples


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir(request.param)


def query_plays(input_dir: str, columns: str, condition: str) -> list[tuple]:
    return to_tuples(
        run_sql(
            expand_dependencies(
                f"-- uses: plays\nSELECT {columns} FROM plays WHERE {condition}"
            ),
            input_dir,
        )
    )


def assert_close_counts(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[key] - n), n) for key, n in exact.items()]
    assert all(error <= max(0.15 * n, 3) for error, n in errors)
    assert sum(error <= max(0.05 * n, 1) for error, n in errors) >= 0.95 * len(errors)


def test_approx_listeners_per_artist(spark, folder):
    rows = query_plays(
        folder, "artist, user_id", "artist IS NOT NULL AND user_id <> ''"
    )
    result = jobs.approx_artist_listeners(spark, folder).collect()
    assert {row.artist: row.n_plays for row in result} == Counter(
        artist for artist, _ in rows
    )
    assert_close_counts(
        {row.artist: row.approx_listeners for row in result},
        Counter(artist for artist, _ in set(rows)),
    )


def test_approx_listeners_at_high_cardinality(spark):
    events_df = spark.range(300_000).select(
        F.lit("NextSong").alias("page"),
        (F.col("id") % 3).cast("string").alias("artist"),
        (F.col("id") % 100_000).cast("string").alias("user_id"),
    )
    estimates = {
        row.artist: row.approx_listeners
        for row in sketches.artist_listeners(events_df).collect()
    }
    assert_close_counts(estimates, dict.fromkeys("012", 100_000))


def test_approx_reach_per_period(spark, folder):
    users, days = defaultdict(set), defaultdict(set)
    condition = "ts IS NOT NULL AND user_id <> '' AND location <> ''"
    for location, day, user in query_plays(
        folder, "location, event_date, user_id", condition
    ):
        period_starts = {
            "week": day - timedelta(day.weekday()),
            "month": date(day.year, day.month, 1),
            "total": None,
        }
        for period in period_starts.items():
            users[location, *period].add(user)
            days[location, *period].add(day)
    result = {
        tuple(row[:3]): row for row in jobs.approx_reach_rollup(spark, folder).collect()
    }
    assert {key: row.n_days for key, row in result.items()} == {
        key: len(dates) for key, dates in days.items()
    }
    assert_close_counts(
        {key: row.approx_users for key, row in result.items()},
        {key: len(user_ids) for key, user_ids in users.items()},
    )


def test_approx_length_percentiles(spark, folder):
    lengths = defaultdict(list)
    for level, length in sorted(
        query_plays(folder, "level, length", "isfinite(length)"), key=lambda row: row[1]
    ):
        lengths[level].append(length)
    result = jobs.approx_length_quantiles(spark, folder).collect()
    assert len(result) == len(lengths) * len(sketches.PERCENTILES)
    for level, pct, n_plays, estimate in result:
        values = lengths[level]
        assert n_plays == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (pct / 100 + 0.005) * n_plays + 1
        assert bisect_right(values, estimate) >= (pct / 100 - 0.005) * n_plays - 1


def assert_heavy_hitters(result: list, counts: Counter) -> None:
    total = sum(counts.values())
    heavy_hitters = {(row.artist, row.song): row for row in result}
    assert {
        song for song, n in counts.items() if n >= 0.005 * total
    } <= heavy_hitters.keys()
    for song, row in heavy_hitters.items():
        assert counts[song] >= 0.004 * total and row.total_plays == total
        assert abs(row.approx_plays - counts[song]) <= 0.001 * total


def test_heavy_hitter_songs(spark, folder):
    counts = Counter(
        query_plays(folder, "artist, song", "artist IS NOT NULL AND song IS NOT NULL")
    )
    assert_heavy_hitters(jobs.approx_heavy_songs(spark, folder).collect(), counts)


def test_heavy_hitter_songs_when_cardinality_exceeds_sketch_capacity(spark):
    n, row_id = 400_000, F.col("id")
    song = (
        F.when(row_id < 2_000, "just heavy")
        .when(row_id < 3_599, "just light")
        .otherwise(row_id.cast("string"))
    )
    events_df = spark.range(n, numPartitions=2).select(
        F.lit("NextSong").alias("page"),
        F.lit("1:a").alias("artist"),
        song.alias("song"),
    )
    counts = Counter({("1:a", "just heavy"): 2_000, ("1:a", "just light"): 1_599})
    counts.update(("1:a", str(i)) for i in range(3_599, n))
    assert_heavy_hitters(sketches.find_heavy_hitter_songs(events_df).collect(), counts)
