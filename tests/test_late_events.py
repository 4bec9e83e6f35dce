"""Tests that very late events give exact results without scanning the intervening history."""

from __future__ import annotations

import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st

from playmart.incremental import deliveries, level_history
from playmart.incremental.level_history import LEVEL_HISTORY, LEVEL_OBSERVATIONS
from playmart.streaming import journeys
from tests.support import (
    DAY,
    MINUTE,
    T0,
    to_multiset,
    make_events_df,
    frame,
    physical_plan,
    play,
    settings,
)


def make_level_events_df(spark, observations: list[tuple]):
    return make_events_df(
        spark,
        [play(user_id=user, ts=ts, level=level) for user, ts, level in observations],
    )


def reference_level_periods(observations: list[tuple]) -> dict:
    """Compute the expected level periods. 'paid' sorts last, so it wins timestamp ties."""
    levels = {(user, ts): level for user, ts, level in sorted(observations)}
    runs = groupby(levels.items(), lambda item: (item[0][0], item[1]))
    return {(user, level, next(run)[0][1]): 1 for (user, level), run in runs}


def test_level_periods_are_independent_of_delivery_order(spark, warehouse):
    rng, observations = random.Random(0), []
    timestamps = [
        -(2**62),
        -5,
        7,
        *(T0 + day * DAY + ms for day in (0, 9, 50) for ms in range(3)),
    ]
    for batch_timestamps in (
        timestamps[::2],
        timestamps[1:3],
        timestamps[7:8],
        timestamps,
    ):
        batch = [
            (str(user), rng.choice(batch_timestamps), rng.choice(["free", "paid"]))
            for user in rng.choices(range(60), k=3 * len(batch_timestamps) ** 2)
        ]
        observations += batch
        level_history.merge_level_history(warehouse, make_level_events_df(spark, batch))
        actual = to_multiset(
            warehouse.read(LEVEL_HISTORY), "user_id", "level", "valid_from"
        )
        assert actual == reference_level_periods(observations)


def test_outlier_timestamps_do_not_trigger_full_history_scan(spark, warehouse):
    history = [(user, T0 + day * DAY, "paid") for user in "12" for day in range(50)]
    history += [("2", 5, "free")]
    level_history.merge_level_history(warehouse, make_level_events_df(spark, history))
    late_events = [("1", 9, "free"), ("2", 9, "paid"), ("1", T0 + 48 * DAY + 1, "free")]
    new_observations = level_history.get_level_observations(
        make_level_events_df(spark, late_events)
    )
    spans = level_history.find_affected_spans(
        new_observations, warehouse.read(LEVEL_HISTORY)
    )
    filtered_df = level_history.filter_observations_by_spans(
        warehouse.read(LEVEL_OBSERVATIONS), spans
    )
    assert to_multiset(filtered_df, "ts") == {(T0 + 49 * DAY,): 2}


def test_reads_only_visits_adjacent_to_batch_days(spark, warehouse):
    starts = [0, T0, T0 + 10 * DAY, T0 + 40 * DAY]
    ends = [1, T0 + 1, T0 + 30 * DAY, T0 + 41 * DAY - MINUTE]
    counts = dict.fromkeys(("n_events", "n_plays"), [2] * 4)
    visits_df = frame(spark, user_id=["1"] * 4, start_ts=starts, end_ts=ends, **counts)
    warehouse.upsert(journeys.VISITS, visits_df)
    batch_df = make_events_df(
        spark, [play(ts=ts) for ts in (5, T0 + 11 * DAY, T0 + 41 * DAY)]
    )
    adjacent_df = journeys.find_adjacent_visits(
        warehouse.scan(journeys.VISITS), journeys.build_partial_visits(batch_df)
    )
    assert to_multiset(adjacent_df, "start_ts") == {
        (ts,): 1 for ts in starts if ts != T0
    }
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        assert "LessThanOrEqual(start_ts," in physical_plan(adjacent_df)


@given(st.lists(st.tuples(st.integers(0, 2000), st.integers(0, 9)), max_size=80))
def test_coalesced_ranges_cover_input_ranges(spans):
    ranges = deliveries.coalesce_ranges(
        (first, first + length) for first, length in spans
    )
    expected = {n for first, length in spans for n in range(first, first + length + 1)}
    covered = {n for first, last in ranges for n in range(first, last + 1)}
    assert expected <= covered and (
        covered == expected or len(ranges) == deliveries.MAX_RANGES
    )
