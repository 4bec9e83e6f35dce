SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, level, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (status >= 400) AS n_errors,
       coalesce(sum(CAST(length AS DOUBLE)) FILTER (page = 'NextSong'), 0) AS play_seconds
FROM staging_events WHERE ts IS NOT NULL GROUP BY ALL
