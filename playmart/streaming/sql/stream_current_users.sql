SELECT user_id,
       first(level ORDER BY ts DESC, level DESC, location DESC) AS level,
       first(location ORDER BY ts DESC, level DESC, location DESC) AS location,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays
FROM staging_events WHERE ts IS NOT NULL AND user_id <> '' GROUP BY user_id
