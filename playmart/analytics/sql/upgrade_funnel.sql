WITH e AS (
    SELECT * FROM staging_events WHERE ts IS NOT NULL AND user_id <> ''
), step_1 AS (
    SELECT user_id, min(ts) AS reached, NULL AS wait
    FROM e WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id
), step_2 AS (
    SELECT user_id, min(ts) AS reached, min(ts - step_1.reached) AS wait
    FROM e JOIN step_1 USING (user_id) WHERE page = 'Upgrade' AND ts > step_1.reached
    GROUP BY user_id
), step_3 AS (
    SELECT user_id, min(ts) AS reached, min(ts - step_2.reached) AS wait
    FROM e JOIN step_2 USING (user_id) WHERE page = 'Submit Upgrade' AND ts > step_2.reached
    GROUP BY user_id
), step_4 AS (
    SELECT user_id, min(ts) AS reached, min(ts - step_3.reached) AS wait
    FROM e JOIN step_3 USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > step_3.reached GROUP BY user_id
), steps AS (
    SELECT 1 AS step, count(*) AS n_users, NULL AS median_ms FROM step_1
    UNION ALL SELECT 2, count(*), median(wait) FROM step_2
    UNION ALL SELECT 3, count(*), median(wait) FROM step_3
    UNION ALL SELECT 4, count(*), median(wait) FROM step_4
)
SELECT step, n_users, n_users / nullif(lag(n_users) OVER (ORDER BY step), 0) AS conversion,
       median_ms / 1000 AS median_seconds
FROM steps
