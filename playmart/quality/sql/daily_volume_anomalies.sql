-- uses: dated_events
WITH daily AS (
    SELECT event_date, count(*) AS n_events,
           count(*) FILTER (status >= 400) / count(*) AS error_rate
    FROM dated_events WHERE ts IS NOT NULL GROUP BY event_date
), compared AS (
    SELECT *, (
        SELECT median(earlier.n_events) FROM daily earlier
        WHERE daily.event_date - earlier.event_date BETWEEN 1 AND 7
    ) AS baseline
    FROM daily
)
SELECT *, coalesce(n_events < 0.5 * baseline OR n_events > 1.5 * baseline, false) AS is_anomaly
FROM compared
