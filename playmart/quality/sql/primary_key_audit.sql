-- uses: build_users, build_songs, build_artists, build_time
WITH keys AS (
    SELECT 'users' AS table_name, user_id AS key_value FROM build_users
    UNION ALL SELECT 'songs', song_id FROM build_songs
    UNION ALL SELECT 'artists', artist_id FROM build_artists
    UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM build_time
)
SELECT table_name, key_value, count(*) AS n_rows
FROM keys GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
