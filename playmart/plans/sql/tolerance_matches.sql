-- uses: plays
SELECT ts, user_id, song, length, song_id, duration
FROM plays
LEFT JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
