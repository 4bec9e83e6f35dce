-- uses: session_steps
WITH RECURSIVE nodes AS (
    SELECT DISTINCT to_artist AS artist, to_song AS song FROM session_steps
), edges AS (
    SELECT *, count(*) / sum(count(*)) OVER (PARTITION BY from_artist, from_song) AS share
    FROM session_steps WHERE from_song IS NOT NULL
        AND (from_artist <> to_artist OR from_song <> to_song)
    GROUP BY from_artist, from_song, to_artist, to_song
), scores AS (
    SELECT 0 AS iteration, artist, song, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, artist, song,
           (1 - 0.85 * sum(coalesce(inflow, 0)) OVER ()) / count(*)
               OVER () + 0.85 * coalesce(inflow, 0)
    FROM scores
    LEFT JOIN (
        SELECT to_artist, to_song, sum(score * share) AS inflow
        FROM scores JOIN edges ON from_artist = artist AND from_song = song GROUP BY ALL
    ) ON to_artist = artist AND to_song = song
    WHERE iteration < 20
)
SELECT artist, song, score FROM scores WHERE iteration = 20
