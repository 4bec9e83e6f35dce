SELECT 'staging_songs' AS table_name, count(*) AS n_rows FROM staging_songs
UNION ALL SELECT 'staging_events', 0
