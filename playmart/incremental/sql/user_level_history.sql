WITH instants AS (
    SELECT user_id, ts, max(level) AS level
    FROM (FROM staging_events UNION ALL FROM next_events)
    WHERE ts IS NOT NULL AND user_id <> '' AND level IN ('free', 'paid') GROUP BY ALL
), changes AS (
    SELECT * FROM instants QUALIFY level IS DISTINCT
    FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, CAST(row_number() OVER timeline AS INTEGER) AS version, level, ts AS valid_from,
       lead(ts) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY user_id ORDER BY ts)
