-- uses: facts, build_users, build_songs, build_artists, build_time
WITH keys AS (
    SELECT 'songplays' AS table_name, CAST(row_number() OVER () AS VARCHAR) AS key FROM facts
    UNION ALL SELECT 'users', user_id FROM build_users
    UNION ALL SELECT 'songs', song_id FROM build_songs
    UNION ALL SELECT 'artists', artist_id FROM build_artists
    UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM build_time
)
SELECT name AS table_name, count(keys.table_name) AS n_rows, count(DISTINCT key) AS n_keys,
       count(keys.table_name) - count(key) AS n_null_keys
FROM unnest(['songplays', 'users', 'songs', 'artists', 'time']) AS tables (name)
LEFT JOIN keys ON keys.table_name = name
GROUP BY name
