-- uses: load_log_events, load_song_catalog, populate_star
WITH new_events AS (
    FROM load_log_events EXCEPT FROM staging_events
), new_songs AS (
    FROM load_song_catalog EXCEPT FROM staging_songs
), all_events AS (
    FROM staging_events UNION ALL FROM new_events
), all_songs AS (
    FROM staging_songs UNION ALL FROM new_songs
), old_plays AS (
    SELECT *, EXISTS (
        SELECT 1 FROM staging_songs
        WHERE title = song AND artist_name = artist AND abs(length - duration) < 2
    ) AS was_matched
    FROM staging_events
), merged_facts AS (
    SELECT page, ts, user_id FROM old_plays
    JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
    UNION ALL
    SELECT page, ts, user_id FROM (FROM old_plays WHERE NOT was_matched)
    LEFT JOIN new_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
    UNION ALL
    SELECT page, ts, user_id FROM new_events
    LEFT JOIN all_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
), before_merge AS (
    SELECT table_name, n_rows FROM populate_star
    UNION ALL SELECT 'staging_events', count(*) FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
), after_merge AS (
    SELECT 'staging_events' AS table_name, count(*) AS n_rows FROM all_events
    UNION ALL SELECT 'staging_songs', count(*) FROM all_songs
    UNION ALL SELECT 'songplays', count(*) FROM merged_facts
        WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT 'users', count(*)
        FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM all_events)
    UNION ALL SELECT 'songs', count(*)
        FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM all_songs)
    UNION ALL SELECT 'artists', count(*) FROM (SELECT DISTINCT COLUMNS('^artist_') FROM all_songs)
    UNION ALL SELECT 'time', count(*)
        FROM (SELECT ts // 1000 FROM staging_events UNION SELECT ts // 1000 FROM new_events
            WHERE ts IS NOT NULL)
)
SELECT table_name, before_merge.n_rows AS n_rows_before, after_merge.n_rows AS n_rows_after
FROM before_merge JOIN after_merge USING (table_name)
