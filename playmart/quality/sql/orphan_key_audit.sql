WITH new_facts AS (
    SELECT user_id, song_id, artist_id
    FROM next_events
    LEFT JOIN (FROM staging_songs UNION ALL FROM next_songs)
        ON title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
), orphans AS (
    SELECT 'users' AS dimension, user_id AS key_value FROM new_facts
    ANTI JOIN staging_events USING (user_id)
    UNION ALL SELECT 'songs', song_id FROM new_facts ANTI JOIN staging_songs USING (song_id)
    UNION ALL SELECT 'artists', artist_id FROM new_facts ANTI JOIN staging_songs USING (artist_id)
)
SELECT dimension, key_value, count(*) AS n_facts FROM orphans WHERE key_value IS NOT NULL
GROUP BY ALL
