"""Market basket analysis of sessions and set similarity between listeners."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    SESSION_KEY,
    TRACK_KEY,
    has_listener,
    has_track,
    filter_plays,
)
from playmart.operators.itemsets import find_frequent_itemsets, get_item_columns
from playmart.operators.joins import join_skewed
from playmart.operators.rows import union_all
from playmart.operators.set_similarity import find_similar_sets


def find_song_pairs(facts: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return song pairs that co-occur in at least ``min_sessions`` sessions, with their lift."""
    valid_plays = facts.filter(has_listener()).dropna(subset=["session_id", "song_id"])
    itemsets = find_frequent_itemsets(
        valid_plays, F.struct(*SESSION_KEY), F.col("song_id"), min_sessions, 2
    )
    pairs = itemsets.by_size[2].toDF("song_a", "song_b", "n_both")
    for song_col, count_col in (("song_a", "n_a"), ("song_b", "n_b")):
        pairs = join_skewed(
            pairs, itemsets.by_size[1].toDF(song_col, count_col), song_col
        )
    count_product = F.col("n_a").cast("double") * F.col("n_b")
    lift = F.col("n_both").cast("double") * itemsets.n_baskets / count_product
    return pairs.select("song_a", "song_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def find_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 20, max_size: int = 4
) -> DataFrame:
    """Return sets of two to ``max_size`` artists found in at least ``min_sessions`` sessions."""
    valid_plays = (
        filter_plays(events)
        .filter(has_listener())
        .dropna(subset=["session_id", "artist"])
    )
    itemsets = find_frequent_itemsets(
        valid_plays, F.struct(*SESSION_KEY), F.col("artist"), min_sessions, max_size
    )
    return union_all(
        itemsets.by_size[size].select(
            F.array(*get_item_columns(size)).alias("artists"),
            F.lit(size).alias("set_size"),
            F.col("n_baskets").alias("n_sessions"),
            F.try_divide("n_baskets", F.lit(itemsets.n_baskets)).alias("support"),
        )
        for size in range(2, max_size + 1)
    )


def find_similar_listeners(
    events: DataFrame, threshold: Fraction = Fraction(2, 5), min_songs: int = 5
) -> DataFrame:
    """Return user pairs whose played songs have a Jaccard similarity of at least ``threshold``."""
    valid_plays = filter_plays(events).filter(has_listener() & has_track())
    pairs = find_similar_sets(valid_plays, "user_id", TRACK_KEY, threshold, min_songs)
    return pairs.withColumnsRenamed({"first": "user_a", "second": "user_b"})
