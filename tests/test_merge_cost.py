"""Tests that fact loads and merges shuffle hashes instead of names, and only the affected rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from playmart.incremental.facts import rematch_late_catalog, find_unmatched_fact_ids
from playmart.matching.exact import get_unmatched_plays_prefiltered, get_unmatched_plays
from playmart.plans import etl, star
from playmart.scratch import ScratchSpace, materialize
from playmart.tables.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tests.shuffles import (
    USER_AGENT_BYTES,
    TOTAL_PLAY_BYTES,
    n_bytes,
    make_numbered_songs_df,
    watching_writes,
    make_wide_plays_df,
)
from tests.support import (
    to_multiset,
    make_events_df,
    make_song,
    physical_plan,
    play,
    make_songs_df,
)


def test_matching_does_not_shuffle_name_columns(spark):
    long_name = F.repeat(F.lit("x"), USER_AGENT_BYTES)
    plays_df = make_wide_plays_df(spark).withColumns(
        {"artist": long_name, "user_agent": F.lit("short")}
    )
    songs_df = make_numbered_songs_df(spark, range(90)).withColumn(
        "artist_name", long_name
    )
    plays_df = materialize(plays_df)
    songs_df = materialize(songs_df)
    with watching_writes(spark) as shuffles:
        facts_df = materialize(star.build_songplays(plays_df, songs_df))
    assert n_bytes(shuffles) < TOTAL_PLAY_BYTES / 10
    assert to_multiset(facts_df, "song_id") == {(None,): 200} | {
        (f"S{n}",): 20 for n in range(90)
    }


def test_hashed_join_keys_match_same_rows_as_names(spark):
    song_artist_pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
        ("", "c"),
        (None, "c"),
        ("c", None),
    ]
    lengths = [9.0, 11.0, None, float("nan")]
    plays_df = make_events_df(
        spark,
        [
            play(song=s, artist=a, length=n)
            for s, a in song_artist_pairs
            for n in lengths
        ],
    )
    song_id_by_title = {"ab": "whole", "": "empty", None: "missing"}
    songs_df = make_songs_df(
        spark,
        [
            make_song(*s, artist_name="c", duration=9.0)
            for s in song_id_by_title.items()
        ],
    )
    facts_df = star.build_songplays(plays_df, songs_df)
    assert to_multiset(facts_df, "song_id") == {
        ("whole",): 1,
        ("empty",): 1,
        (None,): 22,
    }
    by_hash_df = get_unmatched_plays_prefiltered(
        plays_df, songs_df, ScratchSpace(spark)
    )
    by_name_df = get_unmatched_plays(plays_df, songs_df)
    assert by_hash_df.count() == 22 and by_hash_df.exceptAll(by_name_df).isEmpty()


def test_large_catalog_with_small_file_size_is_not_broadcast(spark):
    song_ids_df = spark.range(150_000).select(
        F.col("id").cast("string").alias("song_id")
    )
    songs_df = materialize(
        song_ids_df.crossJoin(make_numbered_songs_df(spark, range(1)).drop("song_id"))
    )
    assert "Broadcast" not in physical_plan(
        star.build_weighted_facts(make_wide_plays_df(spark), songs_df)
    )


def test_finds_unmatched_plays_without_shuffling_full_rows(spark):
    plays_df = make_wide_plays_df(spark)
    with watching_writes(spark) as shuffles:
        unmatched_df = materialize(
            get_unmatched_plays_prefiltered(
                plays_df, make_numbered_songs_df(spark, range(50)), ScratchSpace(spark)
            )
        )
    assert n_bytes(shuffles) < TOTAL_PLAY_BYTES / 10
    assert to_multiset(unmatched_df) == to_multiset(
        plays_df.filter(F.col("song").cast("int") >= 50)
    )


def test_finds_superseded_facts_without_shuffling_full_rows(spark, warehouse):
    plays_df = make_wide_plays_df(spark)
    etl.load_songplays(warehouse, plays_df, make_numbered_songs_df(spark, range(50)))
    facts_df = warehouse.read(SONGPLAYS)
    with watching_writes(spark) as shuffles:
        fact_ids_df = materialize(find_unmatched_fact_ids(facts_df, plays_df))
    assert n_bytes(shuffles) < TOTAL_PLAY_BYTES / 5
    assert to_multiset(fact_ids_df) == to_multiset(
        facts_df.filter("song_id IS NULL"), "songplay_id"
    )
    plan = physical_plan(find_unmatched_fact_ids(facts_df, materialize(plays_df)))
    assert not re.search(r"BroadcastHashJoin.*play#", plan)


def test_late_songs_are_compared_only_with_rows_of_same_name(spark, warehouse):
    plays_df = make_wide_plays_df(spark).filter("user_id = '0'")
    songs_df = make_numbered_songs_df(spark, range(2, 1_000))
    warehouse.append(STAGING_EVENTS, plays_df)
    warehouse.append(STAGING_SONGS, songs_df)
    etl.load_songplays(warehouse, plays_df, songs_df)
    rematch_late_catalog(warehouse, make_numbered_songs_df(spark, range(1)), "first")
    with watching_writes(spark) as shuffles:
        rematch_late_catalog(
            warehouse, make_numbered_songs_df(spark, range(2)), "second"
        )
    assert max(shuffle.n_rows for shuffle in shuffles) < 100
    assert to_multiset(warehouse.read(SONGPLAYS), "song_id") == {
        (f"S{n}",): 1 for n in range(20)
    }
