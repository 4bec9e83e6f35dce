"""Exact name matching, with variants that skip, tune or diagnose the duration check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    EVENT_KEY,
    count_listeners,
    has_track,
    filter_plays,
)
from playmart.functions.numbers import abs_diff, sum_or_zero
from playmart.functions.times import SECOND_MS
from playmart.operators.joins import join_skewed
from playmart.operators.rows import count_duplicates, digest, repeat_rows
from playmart.operators.sieve import BloomFilter
from playmart.plans.star import (
    CATALOGUE_MATCH_COLUMNS,
    NAME_JOIN_KEYS,
    PLAY_MATCH_COLUMNS,
    build_catalogue_entries,
    hash_catalogue_names,
    match_catalogue,
    estimate_max_duplicates,
    with_hashed_names,
)
from playmart.scratch import ScratchSpace

TOLERANCES_MS = (500, 1000, 2000, 5000, 10000)


def duration_diff() -> Column:
    """Return the absolute difference between play length and catalogue duration, in float32."""
    return abs_diff(F.col("length"), F.col("duration"))


def count_play_signatures(events: DataFrame) -> DataFrame:
    """Count plays per distinct song, artist and length, as ``n_plays``."""
    return count_duplicates(filter_plays(events).select(*PLAY_MATCH_COLUMNS), "n_plays")


def count_catalogue_durations(catalogue: DataFrame) -> DataFrame:
    """Count catalogue rows per distinct title, artist name and duration, as ``copies``.

    Rows that differ only in their ids match the same plays, so they are deduplicated before joins.
    """
    return count_duplicates(catalogue.select(*CATALOGUE_MATCH_COLUMNS), "copies")


def get_unmatched_plays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the plays that match no catalogue row."""
    return match_catalogue(plays, count_catalogue_durations(catalogue), "left_anti")


def get_matched_plays_prefiltered(
    plays: DataFrame, catalogue: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the plays that match a catalogue row, prefiltering to avoid shuffling other songs."""
    name_filter = BloomFilter(catalogue, F.xxhash64(*NAME_JOIN_KEYS.values()), scratch)
    candidates = name_filter.passing(plays, F.xxhash64(*NAME_JOIN_KEYS))
    return match_catalogue(
        candidates, count_catalogue_durations(catalogue), "left_semi"
    )


def get_unmatched_plays_prefiltered(
    plays: DataFrame, catalogue: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the same rows as ``get_unmatched_plays``, optimized for wide rows that mostly match.

    Unmatched rows are identified by digest. They are shuffled in full only if their names may be
    in the catalogue.
    """
    play_name_hash, catalogue_name_hash = (
        digest(list(cols))[0] for cols in (NAME_JOIN_KEYS, NAME_JOIN_KEYS.values())
    )
    signatures = with_hashed_names(
        plays.select(*PLAY_MATCH_COLUMNS), NAME_JOIN_KEYS
    ).distinct()
    unmatched_signatures = scratch.store(
        get_unmatched_plays(signatures.hint("merge"), hash_catalogue_names(catalogue))
    )
    unmatched_filter = BloomFilter(
        unmatched_signatures, F.xxhash64("song", "length"), scratch
    )
    candidates = unmatched_filter.passing(plays, F.xxhash64(play_name_hash, "length"))
    catalogue_subset = BloomFilter(
        unmatched_signatures, F.col("song"), scratch
    ).passing(catalogue, catalogue_name_hash)
    name_filter = BloomFilter(catalogue_subset, catalogue_name_hash, scratch)
    verified_unmatched = get_unmatched_plays(
        name_filter.passing(candidates, play_name_hash), catalogue_subset
    )
    return name_filter.stopped(candidates, play_name_hash).unionByName(
        verified_unmatched
    )


def prefilter_catalogue_by_name(
    catalogue: DataFrame, songs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter the catalogue to title and artist pairs in ``songs``, plus a few false positives."""
    name_hash = F.xxhash64(*NAME_JOIN_KEYS.values())
    return BloomFilter(songs, name_hash, scratch).passing(catalogue, name_hash)


def with_match_counts(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the distinct rows of ``plays`` with ``n_plays`` and ``n_matches`` per play."""
    play_counts = count_duplicates(plays, "n_plays")
    return (
        match_catalogue(play_counts, count_catalogue_durations(catalogue))
        .groupBy(*play_counts.columns)
        .agg(sum_or_zero(F.col("copies")).alias("n_matches"))
    )


def match_outcome_aggs(n_matches: Column) -> list[Column]:
    """Return sums of ``n_plays`` for zero, one and multiple matches, ignoring null match counts."""
    conditions = {
        "n_unmatched": n_matches == 0,
        "n_single": n_matches == 1,
        "n_multiple": n_matches > 1,
    }
    return [
        sum_or_zero(F.when(condition, F.col("n_plays"))).alias(name)
        for name, condition in conditions.items()
    ]


def joined_row_count_agg(n_matches: Column) -> Column:
    """Return an aggregate for the left join row count of ``n_plays`` with ``n_matches`` each."""
    return sum_or_zero(
        F.when(n_matches == 0, 1).otherwise(n_matches) * F.col("n_plays")
    )


def join_by_name(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join the ids and duration of every catalogue row with the same title and artist."""
    entries = build_catalogue_entries(catalogue).withColumnsRenamed(
        {catalogue_col: play_col for play_col, catalogue_col in NAME_JOIN_KEYS.items()}
    )
    matched = join_skewed(plays, entries, list(NAME_JOIN_KEYS), "left")
    return repeat_rows(
        matched.fillna({"copies": 1}), "copies", estimate_max_duplicates(catalogue)
    )


def match_by_name(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join plays to the catalogue on title and artist, with the duration diff as ``gap``."""
    return join_by_name(filter_plays(events), catalogue).select(
        "ts",
        "user_id",
        "song",
        "artist",
        "length",
        "song_id",
        "artist_id",
        "duration",
        duration_diff().alias("gap"),
    )


def with_nearest_match(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ids and ``gap`` of the match nearest in duration, and ``n_candidates``.

    Ties are broken by lowest song id and then artist id, nulls last. No rows are dropped or
    duplicated.
    """
    ids = F.struct(F.isnull("song_id"), "song_id", F.isnull("artist_id"), "artist_id")
    entries = catalogue.groupBy(*CATALOGUE_MATCH_COLUMNS).agg(
        F.min(ids).alias("ids"), F.count("*").alias("copies")
    )
    sort_key = F.struct(duration_diff().alias("gap"), "ids")
    nearest = (
        match_catalogue(plays.select(*PLAY_MATCH_COLUMNS).distinct(), entries, "inner")
        .groupBy(*PLAY_MATCH_COLUMNS)
        .agg(F.min(sort_key).alias("best"), F.sum("copies").alias("n_candidates"))
    )
    return join_skewed(plays, nearest, PLAY_MATCH_COLUMNS, "left").select(
        *plays.columns,
        "best.ids.song_id",
        "best.ids.artist_id",
        "best.gap",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
    )


def match_nearest_duration(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per play, with the match nearest in duration and the candidate count."""
    plays = filter_plays(events).select("ts", *EVENT_KEY, *PLAY_MATCH_COLUMNS)
    return with_nearest_match(plays, catalogue).drop(*PLAY_MATCH_COLUMNS)


def sweep_tolerances(
    events: DataFrame,
    catalogue: DataFrame,
    tolerances_ms: Sequence[int] = TOLERANCES_MS,
) -> DataFrame:
    """Count the plays with zero, one and multiple matches at each tolerance.

    All counts come from a single join at the largest tolerance.
    """
    max_tolerance = max(tolerances_ms) / SECOND_MS
    matched = match_catalogue(
        count_play_signatures(events),
        count_catalogue_durations(catalogue),
        "left",
        max_tolerance,
    )
    match_counts = (
        sum_or_zero(F.when(duration_diff() < ms / SECOND_MS, F.col("copies")))
        for ms in tolerances_ms
    )
    per_signature = matched.groupBy(*PLAY_MATCH_COLUMNS, "n_plays").agg(
        F.array(*match_counts).alias("n_matches")
    )

    def build_outcome(index: int, ms: int) -> Column:
        n_matches = F.col("n_matches")[index]
        n_rows = joined_row_count_agg(n_matches).alias("n_rows")
        return F.struct(
            F.lit(ms).alias("tolerance_ms"), *match_outcome_aggs(n_matches), n_rows
        )

    outcomes = F.array(
        *(build_outcome(index, ms) for index, ms in enumerate(tolerances_ms))
    )
    return per_signature.agg(outcomes.alias("outcomes")).select(F.inline("outcomes"))


def diagnose_unmatched_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count unmatched plays and their users by artist, song and first applicable failure reason."""
    entries = catalogue.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), "duration"
    )
    artists = (
        entries.select("artist").distinct().withColumn("artist_known", F.lit(True))
    )
    titles = entries.groupBy("artist", "song").agg(
        (F.count("duration") > 0).alias("has_duration")
    )
    unmatched = get_unmatched_plays(
        filter_plays(events).select(*PLAY_MATCH_COLUMNS, "user_id"), catalogue
    )
    unmatched = join_skewed(unmatched, artists, "artist", "left")
    unmatched = join_skewed(unmatched, titles, ["artist", "song"], "left")
    reason = (
        F.when(~has_track(), "missing_name")
        .when(F.col("artist_known").isNull(), "unknown_artist")
        .when(F.col("has_duration").isNull(), "unknown_title")
        .when(F.col("length").isNull() | ~F.col("has_duration"), "missing_length")
        .otherwise("length_off")
    )
    return unmatched.groupBy("artist", "song", reason.alias("reason")).agg(
        F.count("*").alias("n_plays"), count_listeners().alias("n_users")
    )
