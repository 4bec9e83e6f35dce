"""Normalised and fuzzy matching for plays that have no exact catalogue match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.functions.text import fold_name
from playmart.matching.exact import (
    duration_diff,
    count_play_signatures,
    get_unmatched_plays,
)
from playmart.operators.joins import join_skewed, join_within_tolerance
from playmart.operators.rows import first_per_group
from playmart.plans.star import (
    CATALOGUE_MATCH_COLUMNS,
    PLAY_MATCH_COLUMNS,
    TOLERANCE_SECONDS,
)

MAX_EDITS = 2
# Artists with at most this many titles are compared directly, without segment blocking.
SMALL_TITLE_COUNT = 256


def match_folded_names(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find song ids for unmatched plays after normalising case, whitespace and Unicode form."""
    unmatched_plays = get_unmatched_plays(
        count_play_signatures(events), catalogue
    ).withColumns(
        {
            "folded_song": fold_name(F.col("song")),
            "folded_artist": fold_name(F.col("artist")),
        }
    )
    valid_songs = catalogue.filter(F.col("song_id").isNotNull()).select(
        *CATALOGUE_MATCH_COLUMNS, "song_id"
    )
    folded_songs = valid_songs.distinct().select(
        fold_name(F.col("title")).alias("title"),
        fold_name(F.col("artist_name")).alias("artist_name"),
        "duration",
        "song_id",
    )
    join_keys = {"folded_song": "title", "folded_artist": "artist_name"}
    return (
        join_within_tolerance(
            unmatched_plays,
            folded_songs,
            join_keys,
            ("length", "duration"),
            TOLERANCE_SECONDS,
        )
        .select(*PLAY_MATCH_COLUMNS, "n_plays", "song_id")
        .distinct()
        .groupBy("song", "artist", "song_id")
        .agg(F.sum("n_plays").alias("n_plays"))
    )


def match_fuzzy_titles(
    events: DataFrame, catalogue: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match unmatched plays to the song with the closest title, within ``max_edits`` edits.

    Candidates must have the same artist and a duration within the tolerance. Comparing a play with
    every song by its artist would be quadratic for a name like 'Various', so for artists with more
    than ``SMALL_TITLE_COUNT`` titles, each title is split into ``max_edits + 1`` segments. At least
    one segment must be unedited, so comparing only titles that share a segment loses no matches
    (Li, Deng, Wang and Feng, "Pass-Join", 2011). Rows for other artists are shuffled once rather
    than once per segment.
    """
    valid_songs = catalogue.filter(F.col("song_id").isNotNull())
    title_counts = valid_songs.groupBy("artist_name").agg(
        F.count("*").alias("n_titles")
    )
    prolific_artists = title_counts.filter(F.col("n_titles") > SMALL_TITLE_COUNT)

    def add_blocking_keys(
        df: DataFrame, artist_col: str, output_col: str, segment_hashes: Column
    ) -> DataFrame:
        with_counts = join_skewed(
            df, prolific_artists.toDF(artist_col, "n_titles"), artist_col, "left"
        )
        blocking_keys = F.when(F.col("n_titles").isNull(), F.array(F.lit(0))).otherwise(
            segment_hashes
        )
        return with_counts.withColumn(output_col, F.explode(blocking_keys)).drop(
            "n_titles"
        )

    unmatched_plays = get_unmatched_plays(count_play_signatures(events), catalogue)
    unmatched_plays = add_blocking_keys(
        unmatched_plays,
        "artist",
        "probe",
        _probe_segment_hashes(F.col("song"), max_edits),
    )
    songs = valid_songs.groupBy(*CATALOGUE_MATCH_COLUMNS).agg(
        F.min("song_id").alias("song_id")
    )
    songs = add_blocking_keys(
        songs, "artist_name", "piece", _index_segment_hashes(F.col("title"), max_edits)
    )
    join_keys = {"artist": "artist_name", "probe": "piece"}
    candidates = (
        join_within_tolerance(
            unmatched_plays, songs, join_keys, ("length", "duration"), TOLERANCE_SECONDS
        )
        .withColumn("edits", F.levenshtein("song", "title", max_edits))
        .filter(F.col("edits") > 0)
    )
    best_matches = first_per_group(
        candidates, PLAY_MATCH_COLUMNS, ["edits", duration_diff(), "song_id"]
    )
    return best_matches.groupBy("song", "artist", "song_id").agg(
        F.min("edits").alias("edits"), F.sum("n_plays").alias("n_plays")
    )


def _hash_segment(
    text: Column, title_length: Column, segment_index: int, shift: int, max_edits: int
) -> Column:
    """Hash one segment of ``text``, using the bounds for ``title_length`` offset by ``shift``."""
    start, end = (
        int_div(title_length * boundary, max_edits + 1).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        title_length,
        F.lit(segment_index),
        text.substr(start + (shift + 1), end - start),
    )


def _index_segment_hashes(title: Column, max_edits: int) -> Column:
    return F.array(
        *(
            _hash_segment(title, F.length(title), i, 0, max_edits)
            for i in range(max_edits + 1)
        )
    )


def _probe_segment_hashes(text: Column, max_edits: int) -> Column:
    """Return the ``_index_segment_hashes`` values to probe for titles similar to ``text``.

    For any title within ``max_edits``, some unedited segment has no more edits before it than
    segments before it, and likewise after it. This bounds how far the segment can have shifted.
    """
    probes = [
        _hash_segment(
            text, F.length(text) - length_diff, segment_index, shift, max_edits
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    return F.array_distinct(F.array(*probes))
