-- uses: plays
SELECT ts, user_id, song, artist, length, song_id, artist_id, duration,
       abs(length - duration) AS gap
FROM plays LEFT JOIN staging_songs ON title = song AND artist_name = artist
