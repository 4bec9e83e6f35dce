-- uses: facts, build_users
WITH inactive AS (
    SELECT user_id FROM staging_events
    WHERE user_id <> '' AND ts BETWEEN epoch_ms(DATE '0001-01-01') AND epoch_ms(DATE '10000-01-01') - 1
    GROUP BY user_id HAVING max(ts) < epoch_ms(TIMESTAMP '2021-01-01')
), stored AS (
    SELECT 'staging_events' AS table_name, user_id FROM staging_events
    UNION ALL SELECT 'songplays', user_id FROM facts
    UNION ALL SELECT 'users', user_id FROM build_users
    UNION ALL SELECT 'rejected_plays', user_id FROM staging_events
        WHERE page = 'NextSong' AND (ts IS NULL OR user_id IS NULL)
)
SELECT name AS table_name, count(stored.table_name) AS n_rows_before,
       count(stored.table_name) - count(inactive.user_id) AS n_rows_after
FROM unnest(['staging_events', 'songplays', 'users', 'rejected_plays']) AS tables (name)
LEFT JOIN stored ON stored.table_name = name
LEFT JOIN inactive USING (user_id)
GROUP BY name
