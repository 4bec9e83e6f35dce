WITH marked AS (
    SELECT user_id, ts, page,
           ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS opens
    FROM staging_events WHERE ts IS NOT NULL AND user_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays
FROM numbered GROUP BY user_id, visit
