"""Jobs that run pattern mining on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.mining import baskets, networks
from playmart.plans.star import get_weighted_facts
from playmart.sources.dataset import Dataset


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of catalogue songs that co-occur in at least three sessions."""
    dataset = Dataset(spark, data_dir)
    return baskets.find_song_pairs(get_weighted_facts(dataset))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists that are frequently played in the same session."""
    return baskets.find_frequent_artist_sets(Dataset(spark, data_dir).events)


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play largely the same songs, such as households or duplicates."""
    return baskets.find_similar_listeners(Dataset(spark, data_dir).events)


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by PageRank in the song-to-song transition graph."""
    return networks.song_pagerank(Dataset(spark, data_dir).events)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids that are linked by a shared name, directly or transitively."""
    return networks.artist_identity_clusters(Dataset(spark, data_dir).songs)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities from shared listeners, since the catalogue has no genres."""
    return networks.artist_communities(Dataset(spark, data_dir).events)
