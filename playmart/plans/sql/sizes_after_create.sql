SELECT 'staging_events' AS table_name, count(*) AS n_rows FROM staging_events
UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
UNION ALL SELECT unnest(['songplays', 'users', 'songs', 'artists', 'time']), 0
