WITH logged AS (
    SELECT stage, staging_events.* FROM staging_events, unnest([1, 2, 3]) AS stages (stage)
    UNION ALL SELECT 1, * FROM next_events
), first_match AS (
    SELECT logged.*, song_id, artist_id, title IS NULL AS is_open
    FROM logged
    LEFT JOIN staging_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
), held AS (
    SELECT stage, level, ts, song_id, artist_id FROM first_match WHERE NOT (stage = 3 AND is_open)
    UNION ALL
    SELECT stage, level, ts, next_songs.song_id, next_songs.artist_id
    FROM (FROM first_match WHERE stage = 3 AND is_open)
    LEFT JOIN next_songs ON title = song AND artist_name = artist AND abs(length - duration) < 2
), levels AS (
    SELECT stage, level, count(*) AS n_facts, count(song_id) AS n_matched,
           count(DISTINCT artist_id) AS n_artists,
           count(*) FILTER (dayofweek(make_timestamp(ts // 1000 * 1000000)) IN (0, 6)) AS n_weekend
    FROM held GROUP BY stage, level
), described AS (
    SELECT stage, level, count(DISTINCT (user_id, first_name, last_name, gender)) AS n_user_rows
    FROM logged GROUP BY stage, level
)
SELECT levels.*, n_user_rows
FROM levels JOIN described
    ON described.stage = levels.stage AND described.level IS NOT DISTINCT FROM levels.level
