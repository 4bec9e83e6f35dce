"""Run SQL queries against a stored star schema, given only its location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.tables import Warehouse
from playmart.tables.schema import STAR_TABLES

# Facts by subscription level, joined to all four dimensions. Dimension keys may have duplicates.
# Facts are pre-aggregated before each join, so joins process a row per key and level, not per fact.
# The extra hash comparison lets adaptive query execution split a skewed key, as in ``join_skewed``.
FACTS_BY_LEVEL = """
WITH by_song AS (
    SELECT f.level, sum(f.n) AS n_facts, sum(IF(s.song_id IS NULL, 0, f.n)) AS n_matched,
           count(DISTINCT a.artist_id) AS n_artists
    FROM (SELECT level, song_id, artist_id, count(*) AS n FROM songplays GROUP BY ALL) f
    LEFT JOIN (SELECT DISTINCT song_id FROM songs) s ON f.song_id = s.song_id
    LEFT JOIN (SELECT DISTINCT artist_id FROM artists) a
        ON f.artist_id = a.artist_id AND hash(f.artist_id) = hash(a.artist_id)
    GROUP BY f.level
),
by_time AS (
    SELECT f.level, sum(f.n) AS n_weekend
    FROM (SELECT level, start_time, count(*) AS n FROM songplays GROUP BY ALL) f
    JOIN (SELECT DISTINCT start_time FROM time WHERE weekday IN (0, 6)) t
        ON f.start_time = t.start_time
    GROUP BY f.level
)
SELECT by_song.*, coalesce(by_time.n_weekend, 0) AS n_weekend, coalesce(u.n_rows, 0) AS n_user_rows
FROM by_song
LEFT JOIN by_time ON by_song.level IS NOT DISTINCT FROM by_time.level
LEFT JOIN (SELECT level, count(*) AS n_rows FROM users GROUP BY level) u
    ON by_song.level IS NOT DISTINCT FROM u.level
"""


def query_star(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Run a SQL statement against the current songplays, users, songs, artists and time tables.

    Each table exposes exactly its declared columns and excludes deleted and superseded rows. The
    caller's current database and any of its tables with the same names are unaffected.
    """
    return Warehouse.at(spark, location).sql(statement, *STAR_TABLES)
