-- uses: listener_plays
SELECT DISTINCT user_id, event_date AS day FROM listener_plays
