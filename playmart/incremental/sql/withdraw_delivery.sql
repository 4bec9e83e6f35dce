-- uses: load_log_events, load_song_catalog
WITH logged AS (
    SELECT stage, staging_events.* FROM staging_events, unnest(['before', 'after']) AS t (stage)
    UNION ALL SELECT 'before', * FROM next_events
    UNION ALL
    SELECT stage, load_log_events.* FROM load_log_events, unnest(['before', 'after']) AS t (stage)
), listed AS (
    SELECT stage, staging_songs.* FROM staging_songs, unnest(['before', 'after']) AS t (stage)
    UNION ALL SELECT 'before', * FROM next_songs
    UNION ALL
    SELECT stage, load_song_catalog.*
    FROM load_song_catalog, unnest(['before', 'after']) AS t (stage)
), held AS (
    SELECT stage, 'staging_events' AS name, user_id AS key, NULL AS song_id FROM logged
    UNION ALL SELECT stage, 'staging_songs', song_id, NULL FROM listed
    UNION ALL
    SELECT logged.stage, 'songplays', user_id, song_id
    FROM logged
    LEFT JOIN listed ON listed.stage = logged.stage
        AND title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT stage, 'users', user_id, NULL FROM logged
        GROUP BY stage, user_id, first_name, last_name, gender, level
    UNION ALL SELECT stage, 'songs', song_id, NULL FROM listed
        GROUP BY stage, song_id, title, artist_id, year, duration
    UNION ALL SELECT stage, 'artists', artist_id, NULL
    FROM (SELECT DISTINCT stage, COLUMNS('^artist_') FROM listed)
    UNION ALL SELECT DISTINCT stage, 'time', CAST(ts // 1000 AS VARCHAR), NULL FROM logged
)
SELECT table_name,
       count(*) FILTER (stage = 'before') AS n_before,
       count(*) FILTER (stage = 'after') AS n_after,
       count(DISTINCT key) FILTER (stage = 'after') AS n_keys,
       CASE table_name WHEN 'songplays' THEN count(song_id) FILTER (stage = 'after') END AS n_matched
FROM unnest(['staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time'])
    AS tables (table_name)
LEFT JOIN held ON name = table_name
GROUP BY table_name
