"""Test the star schema tables against hand-computed results."""

from __future__ import annotations

from collections import Counter

import pytest

from playmart.plans import etl, star
from playmart.tables.schema import (
    CORE_TABLES,
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from tests.support import T0, to_multiset, make_events_df, play, make_songs_df

SONG_FIELDS = (
    "song_id",
    "title",
    "duration",
    "artist_id",
    "artist_name",
    "artist_location",
)
CATALOGUE = [
    dict(zip(SONG_FIELDS, values))
    for values in [
        ("S1", "Alpha", 200.0, "R1", "Ann", "Oslo"),
        ("S2", "Beta", 180.0, "R2", "Bo", ""),
        ("S3", "Beta", 181.0, "R2", "Bo", ""),
        ("S4", "Gamma", 300.0, "R1", "Ann", "Bergen"),
        ("S4", "Gamma", 300.0, "R1", "Ann", "Bergen"),
        ("S5", "Delta", None, "R3", "Cy", None),
    ]
]
# Each case is (description, song, artist, length, expected song IDs in the fact table).
MATCH_CASES = [
    ("exact", "Alpha", "Ann", 200.0, ["S1"]),
    ("inside the tolerance", "Alpha", "Ann", 201.99, ["S1"]),
    ("inside, in the bin below", "Alpha", "Ann", 198.5, ["S1"]),
    ("upper bound", "Alpha", "Ann", 202.0, [None]),
    ("lower bound", "Alpha", "Ann", 198.0, [None]),
    ("202 in float32", "Alpha", "Ann", 201.999999, [None]),
    ("reissue", "Beta", "Bo", 180.5, ["S2", "S3"]),
    ("repeated catalogue row", "Gamma", "Ann", 300.0, ["S4", "S4"]),
    ("case", "alpha", "Ann", 200.0, [None]),
    ("other artist", "Alpha", "Bo", 200.0, [None]),
    ("null duration", "Delta", "Cy", 100.0, [None]),
    ("null names", None, None, None, [None]),
]
PLAYS = [
    play(location=case, song=song, artist=artist, length=length, ts=T0 + 500 * i)
    for i, (case, song, artist, length, _) in enumerate(MATCH_CASES)
]
NON_FACT_EVENTS = [
    play(page="nextsong", level="paid"),
    play(page=None, user_id=""),
    play(user_id=None),
    play(ts=None),
    play(ts=2**62),
]


@pytest.fixture
def events(spark):
    return make_events_df(spark, PLAYS + NON_FACT_EVENTS)


@pytest.fixture
def catalogue(spark):
    return make_songs_df(spark, CATALOGUE)


def test_songplays_has_one_row_per_match_and_keeps_unmatched_plays(events, catalogue):
    expected = Counter(
        (case[0], song_id) for case in MATCH_CASES for song_id in case[-1]
    )
    assert (
        to_multiset(star.build_songplays(events, catalogue), "location", "song_id")
        == expected
    )


def test_songplays_keeps_empty_user_ids_and_duplicates(spark, catalogue):
    events_df = make_events_df(spark, [play(user_id="")] * 2)
    assert to_multiset(star.build_songplays(events_df, catalogue), "user_id") == {
        ("",): 2
    }


def test_fact_weights_sum_to_songplays_row_count(events, catalogue):
    weights = to_multiset(star.build_weighted_facts(events, catalogue), "n_facts")
    assert sum(weight * n for (weight,), n in weights.items()) == 14
    assert to_multiset(
        star.to_weighted_facts(star.build_songplays(events, catalogue)), "n_facts"
    ) == {(1,): 14}


def test_plays_without_start_time_or_user_id_are_quarantined(
    warehouse, events, catalogue
):
    etl.load_songplays(warehouse, events, catalogue)
    assert to_multiset(warehouse.read(REJECTED_PLAYS), "ts", "reason") == Counter(
        [(T0, "no_user_id"), (None, "no_start_time"), (2**62, "no_start_time")]
    )


def test_dimensions_deduplicate_by_full_row_not_by_key(events, catalogue):
    assert to_multiset(star.build_users(events), "user_id", "level") == Counter(
        [("1", "free"), ("1", "paid"), ("", "free"), (None, "free")]
    )
    assert to_multiset(star.build_artists(catalogue), "artist_id") == {
        ("R1",): 2,
        ("R2",): 1,
        ("R3",): 1,
    }
    assert star.build_songs(catalogue).count() == 5
    assert star.build_time(events).count() == 6 + 1


def test_reload_without_reset_appends_duplicates(warehouse, events, catalogue):
    for _ in range(2):
        warehouse.append(STAGING_EVENTS, events)
        warehouse.append(STAGING_SONGS, catalogue)
        etl.populate_star(
            warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
        )
    n_facts = 14 + 4 * 7 + 2 * 7
    assert dict(etl.count_table_rows(warehouse, CORE_TABLES).collect()) == {
        "staging_events": 34,
        "staging_songs": 12,
        "songplays": n_facts,
        "users": 8,
        "songs": 10,
        "artists": 8,
        "time": 14,
    }
    assert to_multiset(warehouse.read(SONGPLAYS), "songplay_id") == {
        (i,): 1 for i in range(1, n_facts + 1)
    }
