-- uses: match_by_name
SELECT ts, user_id, song, song_id FROM match_by_name
