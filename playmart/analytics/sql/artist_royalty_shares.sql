-- uses: listener_plays
WITH nearest AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, user_id, artist_id
    FROM listener_plays
    JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE level = 'paid'
    QUALIFY row_number() OVER (
        PARTITION BY play_no ORDER BY abs(length - duration), song_id, artist_id
    ) = 1
), weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY month) AS of_plays,
           1 / count(*) OVER (PARTITION BY month, user_id)
             / count(DISTINCT user_id) OVER (PARTITION BY month) AS of_fees
    FROM nearest WHERE artist_id IS NOT NULL
)
SELECT month, artist_id, count(*) AS n_plays, sum(of_plays) AS pro_rata_share,
       sum(of_fees) AS user_centric_share
FROM weighted GROUP BY month, artist_id
