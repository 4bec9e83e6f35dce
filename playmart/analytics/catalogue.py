"""Catalogue size and play counts by release decade, location and artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.analytics.measures import count_facts_by, most_played_key, total_facts
from playmart.functions.numbers import is_valid_coordinate
from playmart.operators.rows import first_per_group


def plays_by_release_decade(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count catalogue songs, played songs and facts per decade, which is null for unknown years."""
    song_years = (
        catalogue.dropna(subset="song_id")
        .groupBy("song_id")
        .agg(F.max("year").alias("year"))
    )
    year = F.col("year").cast("int")
    decade_counts = (
        _with_fact_counts(song_years, facts, "song_id")
        .groupBy(F.when(year > 0, year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("n_songs"),
            F.count_if(F.col("n_facts") > 0).alias("n_played_songs"),
            total_facts(),
        )
    )
    overall_total = F.sum("n_facts").over(Window.partitionBy())
    return decade_counts.withColumn("share", F.try_divide("n_facts", overall_total))


def artist_map_grid(
    facts: DataFrame, catalogue: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Return the artist count, fact count and top artist per latitude/longitude grid cell."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    geolocated = catalogue.filter(
        F.col("artist_id").isNotNull() & is_valid_coordinate(latitude, longitude)
    )
    artist_locations = first_per_group(geolocated, ["artist_id"], [latitude, longitude])

    def snap_to_grid(coordinate: Column) -> Column:
        return (F.floor(coordinate.cast("double") / cell_degrees) * cell_degrees).cast(
            "int"
        )

    return (
        _with_fact_counts(artist_locations, facts, "artist_id")
        .groupBy(
            snap_to_grid(latitude).alias("cell_latitude"),
            snap_to_grid(longitude).alias("cell_longitude"),
        )
        .agg(
            F.count("*").alias("n_artists"),
            total_facts(),
            most_played_key("artist_id").alias("top_artist_id"),
        )
    )


def artist_catalog_coverage(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each artist's total and unplayed song counts, and their top song's share of facts."""
    artist_songs = catalogue.select("artist_id", "song_id").dropna().distinct()
    n_facts = F.sum("n_facts")
    return (
        _with_fact_counts(artist_songs, facts, "artist_id", "song_id")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_songs"),
            F.count_if(F.col("n_facts") == 0).alias("n_unplayed"),
            total_facts(),
            F.when(n_facts > 0, most_played_key("song_id")).alias("top_song_id"),
            F.try_divide(F.max("n_facts"), n_facts).alias("top_song_share"),
        )
    )


def _with_fact_counts(df: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """Add ``n_facts``, defaulting to 0. Both sides have one row per key, so the join has no skew."""
    return df.join(count_facts_by(facts, *keys), list(keys), "left").fillna(
        {"n_facts": 0}
    )
