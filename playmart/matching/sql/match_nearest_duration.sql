-- uses: plays
SELECT ts, user_id, session_id, item_in_session, song_id, artist_id, abs(length - duration) AS gap,
       count(duration) OVER (PARTITION BY play_no) AS n_candidates
FROM plays
LEFT JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY gap, song_id, artist_id) = 1
