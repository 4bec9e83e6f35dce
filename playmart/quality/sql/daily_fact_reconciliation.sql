-- uses: plays
WITH counted AS (
    SELECT event_date, CASE WHEN ts IS NOT NULL AND user_id IS NOT NULL THEN (
        SELECT count(*) FROM staging_songs
        WHERE title = song AND artist_name = artist AND abs(length - duration) < 2
    ) END AS n
    FROM plays
)
SELECT event_date AS play_date, count(*) AS n_plays, count(*) - count(n) AS n_rejected,
       count(*) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n = 1) AS n_single,
       count(*) FILTER (n > 1) AS n_multiple,
       CAST(coalesce(sum(n), 0) + n_unmatched AS BIGINT) AS n_facts,
       (n_single + n_multiple) / nullif(count(n), 0) AS match_rate
FROM counted GROUP BY event_date
