"""Tests that jobs shuffle and broadcast only the data they need rather than entire tables."""

from __future__ import annotations

import hashlib
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from playmart.analytics.star_sql import FACTS_BY_LEVEL, query_star
from playmart.incremental import repair
from playmart.incremental.deliveries import get_new_events
from playmart.incremental.facts import rematch_late_catalog
from playmart.incremental.withdrawal import withdraw_delivery
from playmart.learning.recommendations import ArtistRecommender
from playmart.matching.lenient import match_fuzzy_titles
from playmart.operators.joins import join_skewed
from playmart.plans import etl, star
from playmart.plans.jobs import not_null_guard
from playmart.plans.layouts import denormalize
from playmart.plans.staging import SONG_PATHS
from playmart.scratch import materialize
from playmart.sources.dataset import FILES_PER_BATCH
from playmart.sources.listed_files import read_documents
from playmart.streaming.landings import LandingZone, start_staging_stream
from playmart.tables.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tests.shuffles import (
    TOTAL_PLAY_BYTES,
    N_PLAYS,
    NO_BROADCAST_CONF,
    before_writes,
    n_bytes,
    make_numbered_songs_df,
    measure_shuffles,
    watching_writes,
    make_wide_plays_df,
)
from tests.support import (
    T0,
    to_multiset,
    make_events_df,
    frame,
    make_song_play,
    make_song,
    physical_plan,
    play,
    settings,
    make_songs_df,
    write,
)


def test_recommender_does_not_broadcast_user_artist_tables(spark):
    recommender = ArtistRecommender(make_wide_plays_df(spark), date(2022, 1, 1))
    for df in (recommender.recommend(), recommender.most_popular()):
        plan = physical_plan(df)
        assert not re.search(r"BroadcastHashJoin.*(place#|LeftAnti)", plan)


def test_recommender_does_not_collect_tables_on_driver(spark):
    artists_by_user = {"1": "ab", "2": "bc", "3": "ac", "4": "abc"}
    plays = (
        play(user_id=user, artist=name)
        for user, names in artists_by_user.items()
        for name in names
    )
    plans = []
    with before_writes(lambda df: plans.append(physical_plan(df, run=True))):
        recommender = ArtistRecommender(make_events_df(spark, plays), date(2022, 1, 1))
        recommendations_df = materialize(recommender.recommend())
    assert not [plan for plan in plans if "Broadcast" in plan]
    assert to_multiset(recommendations_df, "user_id", "artist") == dict.fromkeys(
        zip("123", "cab"), 1
    )


def test_file_backlog_is_processed_in_one_batch(warehouse, tmp_path):
    n_files = FILES_PER_BATCH + 1
    write(
        tmp_path, {f"songs/{n}.json": f'{{"song_id": "{n}"}}' for n in range(n_files)}
    )
    landing_zone = LandingZone(
        STAGING_SONGS, f"{tmp_path}/songs", read_documents, SONG_PATHS
    )
    batches = []
    start_staging_stream(
        warehouse, [landing_zone], then=batches.append
    ).awaitTermination()
    assert len(batches) == 1
    assert to_multiset(warehouse.read(STAGING_SONGS), "song_id") == {
        (str(n),): 1 for n in range(n_files)
    }


def test_reconciling_duplicate_facts_does_not_shuffle_wide_rows(spark, warehouse):
    plays_df = make_wide_plays_df(spark)
    plays_df = plays_df.union(plays_df.filter("user_id = '1'"))
    songs_df = make_numbered_songs_df(spark, range(90))
    for _ in range(2):
        warehouse.append(
            SONGPLAYS, star.build_songplays(plays_df.filter("user_id != '2'"), songs_df)
        )
    expected_df = materialize(repair.build_expected_rows(SONGPLAYS, plays_df, songs_df))
    with watching_writes(spark) as shuffles:
        assert repair.reconcile_table(warehouse, SONGPLAYS, expected_df) == (
            N_PLAYS,
            20,
        )
    assert n_bytes(shuffles) < TOTAL_PLAY_BYTES / 2
    expected_ids = [*range(1, N_PLAYS + 1), *range(2 * N_PLAYS + 1, 2 * N_PLAYS + 21)]
    assert to_multiset(warehouse.read(SONGPLAYS), "songplay_id") == {
        (n,): 1 for n in expected_ids
    }


def test_unmatched_facts_do_not_cause_partition_skew(spark):
    plays_df = make_wide_plays_df(spark)
    songs_df = make_numbered_songs_df(spark, range(1))
    facts_df = star.build_songplays(plays_df, songs_df)
    dimensions = (
        star.build_users(plays_df),
        star.build_songs(songs_df),
        star.build_artists(songs_df),
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        wide_partition_sizes = to_multiset(
            denormalize(facts_df, *dimensions).select(F.spark_partition_id())
        )
        joined_df = join_skewed(
            facts_df, dimensions[1], "song_id", "left", ["user_id", "start_time"]
        )
        joined_partition_sizes = to_multiset(joined_df.select(F.spark_partition_id()))
    assert wide_partition_sizes.total() == joined_partition_sizes.total() == N_PLAYS
    assert (
        max(*wide_partition_sizes.values(), *joined_partition_sizes.values())
        < N_PLAYS / 2
    )


def test_facts_by_level_aggregates_before_joining_dimensions(spark, warehouse):
    plays_df = make_wide_plays_df(spark).withColumn("ts", F.lit(T0))
    etl.populate_star(warehouse, plays_df, make_numbered_songs_df(spark, range(90)))
    with settings(spark, NO_BROADCAST_CONF):
        result_df = query_star(spark, warehouse.location, FACTS_BY_LEVEL)
        assert (
            max(shuffle.n_rows for shuffle in measure_shuffles(result_df)) < N_PLAYS / 2
        )
    assert to_multiset(result_df, "n_facts", "n_matched", "n_artists") == {
        (N_PLAYS, 1_800, 1): 1
    }


def test_delete_shuffles_remaining_rows_only_for_the_write(spark, warehouse):
    warehouse.append(STAGING_EVENTS, make_wide_plays_df(spark))
    with watching_writes(spark) as shuffles:
        warehouse.delete(STAGING_EVENTS, frame(spark, user_id=["7", None]))
    assert n_bytes(shuffles) < 1.5 * TOTAL_PLAY_BYTES
    remaining = to_multiset(warehouse.read(STAGING_EVENTS), "user_id")
    assert remaining == {(str(n),): 20 for n in range(100) if n != 7}


def test_deduplication_shuffles_only_candidate_duplicates(spark):
    plays_df = make_wide_plays_df(spark)
    delivery_df = plays_df.union(plays_df.filter("user_id = '1'"))
    with settings(spark, NO_BROADCAST_CONF):
        new_events_df = get_new_events(delivery_df, plays_df.filter("user_id = '2'"))
        assert n_bytes(measure_shuffles(new_events_df)) < TOTAL_PLAY_BYTES / 10
    assert to_multiset(new_events_df) == to_multiset(plays_df.filter("user_id != '2'"))


@pytest.mark.parametrize("n_titles", [100, 1_000])
def test_fuzzy_match_segments_titles_only_for_artists_with_many_songs(spark, n_titles):
    titles = [hashlib.sha256(bytes(n)).hexdigest()[:12] for n in range(n_titles)]
    songs_df = make_songs_df(spark, [make_song(title, title) for title in titles])
    plays_df = make_events_df(
        spark, [make_song_play(f"{title[:3]}{title[4:]}!") for title in titles]
    )
    with settings(spark, NO_BROADCAST_CONF):
        matches_df = match_fuzzy_titles(plays_df, songs_df)
        max_shuffle_rows = max(
            shuffle.n_rows for shuffle in measure_shuffles(matches_df)
        )
    assert to_multiset(matches_df, "song_id", "edits", "n_plays") == {
        (title, 2, 1): 1 for title in titles
    }
    assert (max_shuffle_rows > 2 * n_titles) == (n_titles > 256)


def test_late_song_rematch_shuffles_only_unmatched_plays(spark, warehouse):
    plays_df = make_wide_plays_df(spark)
    songs_df = make_numbered_songs_df(spark, range(98))
    warehouse.append(STAGING_EVENTS, plays_df)
    warehouse.append(STAGING_SONGS, songs_df)
    etl.load_songplays(warehouse, plays_df, songs_df)
    with watching_writes(spark) as shuffles:
        rematch_late_catalog(
            warehouse, make_numbered_songs_df(spark, range(98, 99)), "late"
        )
    assert n_bytes(shuffles) < TOTAL_PLAY_BYTES / 2
    song_id_counts = to_multiset(warehouse.read(SONGPLAYS), "song_id")
    assert song_id_counts == {
        (song_id,): 20 for song_id in (None, *(f"S{n}" for n in range(99)))
    }


def test_not_null_guard_does_not_repartition_facts_without_song_skew(spark, tmp_path):
    plays_df = make_wide_plays_df(spark)
    plays_df.write.parquet(f"{tmp_path}/staging_events.parquet")
    plays_df.limit(1).write.parquet(f"{tmp_path}/next_events.parquet")
    make_numbered_songs_df(spark, range(100)).write.parquet(
        f"{tmp_path}/staging_songs.parquet"
    )
    with watching_writes(spark) as shuffles:
        outcomes_df = not_null_guard(spark, str(tmp_path))
    assert n_bytes(shuffles) < 2.5 * TOTAL_PLAY_BYTES
    assert to_multiset(outcomes_df, "n_rows_after") == {
        (N_PLAYS + n,): 1 for n in range(3)
    }
