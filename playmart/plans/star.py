"""Transformations that build the five star schema tables from the two staging tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import times
from playmart.functions.events import has_valid_ts, filter_plays
from playmart.operators.joins import join_within_tolerance
from playmart.operators.rows import count_duplicates, digest, repeat_rows
from playmart.sources.dataset import Dataset
from playmart.tables import TableSpec
from playmart.tables.schema import ARTISTS, FACT_COLUMNS, SONGS, TIME, USERS

TOLERANCE_SECONDS = 2
NAME_JOIN_KEYS = {"song": "title", "artist": "artist_name"}
# Columns used in the join condition, on the play side and on the catalogue side.
PLAY_MATCH_COLUMNS = [*NAME_JOIN_KEYS, "length"]
CATALOGUE_MATCH_COLUMNS = [*NAME_JOIN_KEYS.values(), "duration"]
# More entries take over 10 MB in memory, even if Spark's file-based size estimate is small.
MAX_BROADCAST_ENTRIES = 100_000
ARTIST_COLUMNS = {
    "artist_id": "artist_id",
    "name": "artist_name",
    "location": "artist_location",
    "latitude": "artist_latitude",
    "longitude": "artist_longitude",
}


def build_catalogue_entries(catalogue: DataFrame) -> DataFrame:
    """Deduplicate the catalogue's match columns and ids, counting occurrences as ``copies``."""
    return count_duplicates(
        catalogue.select(*CATALOGUE_MATCH_COLUMNS, "song_id", "artist_id"), "copies"
    )


def estimate_max_duplicates(catalogue: DataFrame) -> int:
    """Return an upper bound on any entry's ``copies``. Runs a Spark job over the entry hashes."""
    hash_counts = catalogue.groupBy(
        F.xxhash64(*CATALOGUE_MATCH_COLUMNS, "song_id", "artist_id")
    ).count()
    return hash_counts.agg(F.max("count")).first()[0] or 1


def match_catalogue(
    plays: DataFrame,
    entries: DataFrame,
    how: str = "left",
    tolerance: float = TOLERANCE_SECONDS,
) -> DataFrame:
    """Join plays to catalogue entries on title, artist name and duration within ``tolerance``.

    The log has no song id, so this is the only way to join the two sources.
    """
    return join_within_tolerance(
        plays, entries, NAME_JOIN_KEYS, ("length", "duration"), tolerance, how
    )


def with_hashed_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the title and artist name columns with the two halves of their ``digest``.

    Plays and catalogue rows join on the hashes as they do on the names, with far smaller rows.
    """
    names = list(names)
    return df.withColumns(dict(zip(names, digest(names), strict=True)))


def hash_catalogue_names(catalogue: DataFrame) -> DataFrame:
    """Apply ``with_hashed_names`` to the catalogue, dropping unmatchable rows with a null name."""
    names = list(NAME_JOIN_KEYS.values())
    return with_hashed_names(catalogue.dropna(subset=names), names)


def is_valid_play() -> Column:
    """Check that a play has the fact table's required values. An empty user id is allowed."""
    return has_valid_ts() & F.col("user_id").isNotNull()


def filter_valid_plays(events: DataFrame) -> DataFrame:
    """Return the plays that qualify for the fact table."""
    return filter_plays(events).filter(is_valid_play())


def rejected_plays(events: DataFrame) -> DataFrame:
    """Return the plays excluded from the fact table, with the rejection ``reason``."""
    has_start_time = F.coalesce(has_valid_ts(), F.lit(False))
    rejected_df = filter_plays(events).filter(F.col("ts").isNull() | ~is_valid_play())
    return rejected_df.withColumn(
        "reason", F.when(has_start_time, "no_user_id").otherwise("no_start_time")
    )


def match_facts(plays: DataFrame, catalogue: DataFrame, how: str = "left") -> DataFrame:
    """Return one row per play and distinct match, or unmatched play, weighted by ``n_facts``."""
    entries = build_catalogue_entries(hash_catalogue_names(catalogue))
    if catalogue.count() > MAX_BROADCAST_ENTRIES:
        entries = entries.hint("merge")
    matched_df = match_catalogue(with_hashed_names(plays, NAME_JOIN_KEYS), entries, how)
    return matched_df.withColumn("start_time", times.start_time(F.col("ts"))).select(
        *FACT_COLUMNS, F.coalesce("copies", F.lit(1)).alias("n_facts")
    )


def build_weighted_facts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the facts used by reports: the fact columns plus a weight, ``n_facts``.

    Duplicate catalogue rows increase the weight instead of causing join fan-out.
    """
    return match_facts(filter_valid_plays(events), catalogue)


def build_aggregated_facts(
    events: DataFrame, catalogue: DataFrame, **group_cols: Column
) -> DataFrame:
    """Like ``build_weighted_facts``, but keep only the song and artist ids and ``group_cols``.

    Plays are pre-aggregated by song and ``group_cols`` before the shuffle, so the join sees a row
    per group rather than per play. Most effective when ``group_cols`` have low cardinality.
    """
    plays = filter_valid_plays(events).withColumn(
        "start_time", times.start_time(F.col("ts"))
    )
    play_counts = count_duplicates(
        plays.withColumns(group_cols).select(*PLAY_MATCH_COLUMNS, *group_cols),
        "n_plays",
    )
    n_facts = F.col("n_plays") * F.coalesce("copies", F.lit(1))
    return match_catalogue(play_counts, build_catalogue_entries(catalogue)).select(
        *group_cols, "song_id", "artist_id", n_facts.alias("n_facts")
    )


def to_weighted_facts(songplays: DataFrame) -> DataFrame:
    """Convert a stored fact table to weighted facts, giving each row a weight of 1."""
    return songplays.select(*FACT_COLUMNS, F.lit(1).cast("bigint").alias("n_facts"))


def get_weighted_facts(dataset: Dataset) -> DataFrame:
    """Return weighted facts, using the stored fact table if available to avoid the join."""
    stored_facts = dataset.stored_facts
    return (
        build_weighted_facts(dataset.events, dataset.songs)
        if stored_facts is None
        else to_weighted_facts(stored_facts)
    )


def get_aggregated_facts(dataset: Dataset, **group_cols: Column) -> DataFrame:
    """Return aggregated facts, using the stored fact table if available to avoid the join."""
    stored_facts = dataset.stored_facts
    if stored_facts is None:
        return build_aggregated_facts(dataset.events, dataset.songs, **group_cols)
    return count_duplicates(
        stored_facts.withColumns(group_cols).select(
            *group_cols, "song_id", "artist_id"
        ),
        "n_facts",
    )


def build_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build one fact per play and matching catalogue row, or one with null ids if unmatched."""
    return repeat_rows(
        build_weighted_facts(events, catalogue),
        "n_facts",
        estimate_max_duplicates(catalogue),
    )


def build_users(events: DataFrame) -> DataFrame:
    """Build the users dimension from distinct log rows. A user who changed level has two rows."""
    return events.select(*USERS.columns).distinct()


def build_songs(catalogue: DataFrame) -> DataFrame:
    """Build the songs dimension from distinct catalogue rows, including unplayed songs."""
    return catalogue.select(*SONGS.columns).distinct()


def select_artist_columns(catalogue: DataFrame) -> DataFrame:
    """Select the catalogue's artist columns, renamed to match the artists dimension."""
    return catalogue.select(
        *(F.col(source).alias(name) for name, source in ARTIST_COLUMNS.items())
    )


def build_artists(catalogue: DataFrame) -> DataFrame:
    """Build the artists dimension from distinct rows. An artist with two locations has two rows."""
    return select_artist_columns(catalogue).distinct()


def get_distinct_event_times(events: DataFrame) -> DataFrame:
    """Return the distinct event times truncated to seconds, including null, as ``start_time``."""
    epoch_second = F.when(has_valid_ts(), times.millis_to_seconds(F.col("ts")))
    seconds_df = events.select(epoch_second.alias("second")).distinct()
    return seconds_df.select(
        times.seconds_to_timestamp(F.col("second")).alias("start_time")
    )


def with_calendar_fields(df: DataFrame) -> DataFrame:
    """Add the time dimension's calendar fields for ``start_time``."""
    return df.withColumns(times.calendar_fields(F.col("start_time")))


def build_time(events: DataFrame) -> DataFrame:
    """Build the time dimension: each second in which an event occurred, with calendar fields."""
    return with_calendar_fields(get_distinct_event_times(events))


def build_dimension(
    table: TableSpec, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build the given dimension table from its source staging table."""
    builder, source_df = {
        USERS.name: (build_users, events),
        SONGS.name: (build_songs, catalogue),
        ARTISTS.name: (build_artists, catalogue),
        TIME.name: (build_time, events),
    }[table.name]
    return builder(source_df)
