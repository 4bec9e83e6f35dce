-- uses: plays
WITH counted AS (
    SELECT make_timestamp((CAST(floor(ts / 21600000) AS BIGINT) - back) * 21600000000)
               AS window_start,
           artist, song, count(*) AS n_plays
    FROM plays, range(4) AS slides (back)
    WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_plays DESC, artist, song)
           AS INTEGER) AS rank,
       artist, song, n_plays
FROM counted QUALIFY rank <= 5
