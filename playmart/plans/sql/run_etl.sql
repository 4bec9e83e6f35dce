-- uses: loaded_facts
SELECT 'staging_events' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_keys
FROM load_log_events
UNION ALL
SELECT 'staging_songs', count(*), count(DISTINCT song_id) FROM load_song_catalog
UNION ALL
SELECT 'songplays', count(*), count(DISTINCT user_id) FROM loaded_facts
UNION ALL
SELECT 'users', count(*), count(DISTINCT user_id)
FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM load_log_events)
UNION ALL
SELECT 'songs', count(*), count(DISTINCT song_id)
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM load_song_catalog)
UNION ALL
SELECT 'artists', count(*), count(DISTINCT artist_id)
FROM (SELECT DISTINCT COLUMNS('^artist_') FROM load_song_catalog)
UNION ALL
SELECT 'time', count(*), count(second)
FROM (SELECT DISTINCT ts // 1000 AS second FROM load_log_events)
