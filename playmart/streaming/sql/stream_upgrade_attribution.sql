WITH e AS (
    SELECT DISTINCT user_id, ts, page FROM staging_events WHERE ts IS NOT NULL AND user_id <> ''
)
SELECT s.user_id, s.ts AS submit_ts, count(v.ts) AS n_views,
       min(v.ts) AS first_view_ts, max(v.ts) AS last_view_ts
FROM e s
LEFT JOIN (FROM e WHERE page = 'Upgrade') v ON v.user_id = s.user_id
    AND v.ts BETWEEN s.ts - 1800000 AND s.ts
WHERE s.page = 'Submit Upgrade'
GROUP BY ALL
