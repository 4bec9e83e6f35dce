-- uses: listener_plays
SELECT lag(artist) OVER session AS from_artist, lag(song) OVER session AS from_song,
       artist AS to_artist, song AS to_song
FROM (
    SELECT DISTINCT user_id, session_id, ts, artist, song FROM listener_plays
    WHERE session_id IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
WINDOW session AS (PARTITION BY user_id, session_id ORDER BY ts, artist, song)
