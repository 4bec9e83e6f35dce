-- uses: plays
WITH spans AS (
    SELECT event_date, CAST(ts AS DOUBLE) AS starts, ts + 1000 * CAST(length AS DOUBLE) AS ends
    FROM plays WHERE ts IS NOT NULL AND isfinite(length) AND length > 0
), instants AS (
    SELECT event_date, starts AS instant, count(*) AS n FROM spans GROUP BY ALL
), loads AS (
    SELECT instants.*, count(starts) AS load
    FROM instants LEFT JOIN spans ON starts <= instant AND instant < ends
    GROUP BY ALL
)
SELECT event_date AS play_date, CAST(sum(n) AS BIGINT) AS n_plays, max(load) AS peak_plays,
       CAST(first(instant ORDER BY load DESC, instant) AS BIGINT) AS peak_ts
FROM loads GROUP BY event_date
