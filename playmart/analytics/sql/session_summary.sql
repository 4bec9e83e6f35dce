SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS n_artists,
       coalesce(sum(CAST(length AS DOUBLE)) FILTER (page = 'NextSong'), 0) AS play_seconds,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM staging_events WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
GROUP BY user_id, session_id
