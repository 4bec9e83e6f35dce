-- uses: unmatched_plays
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM unmatched_plays JOIN next_songs ON title = song AND artist_name = artist
    AND abs(length - duration) < 2
WHERE ts IS NOT NULL AND user_id IS NOT NULL
