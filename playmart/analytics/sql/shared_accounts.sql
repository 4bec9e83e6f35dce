-- uses: session_summary
WITH loads AS (
    SELECT a.user_id, a.session_id, a.start_ts, count(*) AS n_open
    FROM session_summary a
    JOIN session_summary b ON b.user_id = a.user_id AND a.start_ts BETWEEN b.start_ts AND b.end_ts
    GROUP BY ALL
)
SELECT user_id, count(*) AS n_sessions, max(n_open) AS peak_sessions,
       first(start_ts ORDER BY n_open DESC, start_ts) AS peak_ts
FROM loads GROUP BY user_id HAVING max(n_open) > 1
