-- uses: plays
WITH counted AS (
    SELECT tolerance_ms, play_no,
           count(*) FILTER (abs(length - duration) < tolerance_ms / 1000) AS n
    FROM plays
    LEFT JOIN staging_songs ON title = song AND artist_name = artist,
         unnest([500, 1000, 2000, 5000, 10000]) AS tolerances (tolerance_ms)
    GROUP BY ALL
)
SELECT tolerance_ms, count(*) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n = 1) AS n_single,
       count(*) FILTER (n > 1) AS n_multiple, CAST(sum(greatest(n, 1)) AS BIGINT) AS n_rows
FROM counted GROUP BY tolerance_ms
