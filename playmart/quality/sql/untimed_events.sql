SELECT page, if(ts IS NULL, 'missing', 'out_of_range') AS problem, count(*) AS n_events,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM staging_events
WHERE ts IS NULL OR ts < epoch_ms(DATE '0001-01-01') OR ts >= epoch_ms(DATE '10000-01-01')
GROUP BY ALL
