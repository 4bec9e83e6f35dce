-- uses: dated_events
WITH instants AS (
    SELECT user_id, ts, event_date AS day, max(level) AS level FROM dated_events
    WHERE ts IS NOT NULL AND user_id <> '' AND level IN ('free', 'paid') GROUP BY ALL
), steps AS (
    SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS earlier FROM instants
)
SELECT day, count(*) FILTER (earlier IS NULL AND level = 'free') AS n_new_free,
       count(*) FILTER (earlier IS NULL AND level = 'paid') AS n_new_paid,
       count(*) FILTER (earlier = 'free') AS n_upgrades,
       count(*) FILTER (earlier = 'paid') AS n_downgrades,
       (
           SELECT count(*) FILTER (latest = 'paid') FROM (
               SELECT arg_max(level, ts) AS latest FROM instants
               WHERE instants.day <= steps.day GROUP BY user_id
           )
       ) AS n_paying
FROM steps WHERE level IS DISTINCT FROM earlier GROUP BY day
