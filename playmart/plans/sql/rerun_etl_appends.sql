WITH logged AS (
    SELECT run_no, staging_events.* FROM staging_events, unnest([1, 2]) AS runs (run_no)
    UNION ALL SELECT 2, * FROM next_events
), listed AS (
    SELECT run_no, staging_songs.* FROM staging_songs, unnest([1, 2]) AS runs (run_no)
    UNION ALL SELECT 2, * FROM next_songs
), appended AS (
    SELECT 1 AS run_no, 'staging_events' AS table_name FROM staging_events
    UNION ALL SELECT 2, 'staging_events' FROM next_events
    UNION ALL SELECT 1, 'staging_songs' FROM staging_songs
    UNION ALL SELECT 2, 'staging_songs' FROM next_songs
    UNION ALL
    SELECT logged.run_no, 'songplays'
    FROM logged
    LEFT JOIN listed ON listed.run_no = logged.run_no
        AND title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT run_no, 'users' FROM logged
        GROUP BY run_no, user_id, first_name, last_name, gender, level
    UNION ALL SELECT run_no, 'songs' FROM listed
        GROUP BY run_no, song_id, title, artist_id, year, duration
    UNION ALL SELECT run_no, 'artists'
    FROM (SELECT DISTINCT run_no, COLUMNS('^artist_') FROM listed)
    UNION ALL SELECT run_no, 'time' FROM logged GROUP BY run_no, ts // 1000
)
SELECT runs.run_no, table_name, count(*) AS n_rows
FROM unnest([1, 2]) AS runs (run_no)
JOIN appended ON appended.run_no <= runs.run_no
GROUP BY ALL
