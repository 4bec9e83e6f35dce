"""Tests that denormalization joins the minimum dimension row per key without sorting the facts."""

from __future__ import annotations

import re

from playmart.plans import star
from playmart.plans.layouts import denormalize, deduplicate_by_key
from playmart.scratch import materialize
from tests.shuffles import (
    N_PLAYS,
    NO_BROADCAST_CONF,
    make_numbered_songs_df,
    measure_shuffles,
    make_wide_plays_df,
)
from tests.support import to_multiset, frame, physical_plan, settings


def test_dimension_lookups_use_shuffled_hash_joins(spark):
    plays_df = make_wide_plays_df(spark)
    songs_df = make_numbered_songs_df(spark, range(90))
    facts_df = materialize(star.build_songplays(plays_df, songs_df))
    dimensions = (
        star.build_users(plays_df),
        star.build_songs(songs_df),
        star.build_artists(songs_df),
    )
    with settings(spark, NO_BROADCAST_CONF):
        wide_df = denormalize(facts_df, *dimensions)
        assert (
            re.findall(r"\w+Join", physical_plan(wide_df, run=True))
            == ["ShuffledHashJoin"] * 3
        )
    assert to_multiset(wide_df, "title") == {(None,): N_PLAYS // 10} | {
        (str(n),): 20 for n in range(90)
    }


def test_deduplicate_by_key_keeps_minimum_row_in_one_shuffle(spark):
    df = frame(
        spark,
        name=[None, "b", "b", "é", "z", None, None],
        key=[1, 1, 1, 2, 2, None, None],
        year=[1, None, 3, 1, 2, 5, None],
    )
    deduplicated_df = deduplicate_by_key(df.repartition(2).distinct(), ["key"])
    assert to_multiset(deduplicated_df) == {
        ("b", 1, 3): 1,
        ("z", 2, 2): 1,
        (None, None, 5): 1,
    }
    assert (
        len(measure_shuffles(deduplicate_by_key(materialize(df).distinct(), ["key"])))
        == 1
    )
