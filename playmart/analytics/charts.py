"""Rankings of songs and artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.analytics.measures import count_facts_by, grand_total, total_facts
from playmart.functions.events import count_listeners
from playmart.functions.text import is_nonempty
from playmart.functions.times import DAYS_PER_WEEK, week_start
from playmart.operators.joins import join_skewed
from playmart.operators.rows import top_n_per_group
from playmart.scratch import materialize


def top_songs(facts: DataFrame, catalogue: DataFrame, size: int = 100) -> DataFrame:
    """Return the most played songs, with their titles, artist names and listener counts."""
    sort_cols = [F.desc("n_facts"), "song_id"]
    chart = (
        facts.filter(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(total_facts(), count_listeners().alias("n_users"))
        .orderBy(*sort_cols)
        .limit(size)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_cols)))
    )
    return (
        catalogue.join(chart, "song_id")
        .groupBy(*chart.columns)
        .agg(F.min("title").alias("title"), F.min("artist_name").alias("artist_name"))
        .select("rank", "song_id", "title", "artist_name", "n_facts", "n_users")
    )


def weekly_artist_chart(facts: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's top artists, with their share and their rank in the previous week.

    Ranking every artist would require a window over the whole week. Instead, a charted artist's
    previous rank is computed by counting the artists that sorted at or above it that week.
    """
    facts_with_week = facts.withColumn(
        "week_start", week_start(F.col("start_time").cast("date"))
    )
    weekly_counts = materialize(
        count_facts_by(
            facts_with_week.filter(F.col("artist_id").isNotNull()),
            "week_start",
            "artist_id",
        )
    )
    weekly_totals = weekly_counts.groupBy("week_start").agg(
        F.sum("n_facts").alias("n_week")
    )
    chart = top_n_per_group(
        weekly_counts, ["week_start"], [F.desc("n_facts"), "artist_id"], size
    )

    previous_week = weekly_counts.select(
        F.date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        "artist_id",
        F.struct(-F.col("n_facts"), "artist_id").alias("standing"),
    )
    charted_artists = previous_week.join(
        chart, ["week_start", "artist_id"], "left_semi"
    )
    all_sort_keys = previous_week.select("week_start", F.col("standing").alias("rival"))
    previous_ranks = (
        join_skewed(all_sort_keys, charted_artists, "week_start")
        .groupBy("week_start", "artist_id")
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    return (
        chart.join(weekly_totals, "week_start")
        .join(previous_ranks, ["week_start", "artist_id"], "left")
        .withColumn("share", F.col("n_facts") / F.col("n_week"))
        .select("week_start", "rank", "artist_id", "n_facts", "share", "previous_rank")
    )


def top_songs_by_location(facts: DataFrame, size: int = 3) -> DataFrame:
    """Return each location's most played songs, with their lift (local share / overall share)."""
    valid_facts = facts.filter(
        F.col("song_id").isNotNull() & is_nonempty(F.col("location"))
    )
    counts = materialize(count_facts_by(valid_facts, "location", "song_id"))
    location_totals = counts.groupBy("location").agg(
        F.sum("n_facts").alias("n_location")
    )
    song_totals = counts.groupBy("song_id").agg(F.sum("n_facts").alias("n_song"))
    chart = top_n_per_group(counts, ["location"], [F.desc("n_facts"), "song_id"], size)
    share = F.col("n_facts") / F.col("n_location")
    overall_share = F.col("n_song") / grand_total(counts, "n_facts")
    return join_skewed(
        chart.join(location_totals, "location"), song_totals, "song_id"
    ).select(
        "location",
        "rank",
        "song_id",
        "n_facts",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )
