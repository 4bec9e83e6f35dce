SELECT make_timestamp(ts // 1000 * 1000000) AS start_time,
       user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (FROM next_events EXCEPT FROM staging_events)
LEFT JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
