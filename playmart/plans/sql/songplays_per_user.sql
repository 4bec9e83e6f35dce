-- uses: facts
SELECT user_id, count(*) AS n_facts, count(DISTINCT song_id) AS n_songs,
       count(DISTINCT artist_id) AS n_artists, count(DISTINCT session_id) AS n_sessions,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM facts GROUP BY user_id
