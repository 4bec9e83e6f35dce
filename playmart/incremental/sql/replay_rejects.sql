-- uses: parsed_log, parsed_songs
WITH stages AS (
    SELECT unnest(['before', 'after']) AS stage
), lines AS (
    SELECT *, reason IS NULL OR (stage = 'after' AND reason = 'bad_value') AS is_staged
    FROM parsed_log, stages
), files AS (
    SELECT *, reason IS NULL OR (stage = 'after' AND reason = 'bad_value') AS is_staged
    FROM parsed_songs, stages
), logged AS (
    FROM lines WHERE is_staged
), listed AS (
    FROM files WHERE is_staged
), held AS (
    SELECT stage, if(is_staged, 'staging_events', 'log_rejects') AS name, NULL AS song_id FROM lines
    UNION ALL SELECT stage, if(is_staged, 'staging_songs', 'song_rejects'), NULL FROM files
    UNION ALL
    SELECT logged.stage, 'songplays', song_id
    FROM logged
    LEFT JOIN listed ON listed.stage = logged.stage
        AND title = song AND artist_name = artist AND abs(length - duration) < 2
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
    UNION ALL SELECT stage, 'users', NULL FROM logged
        GROUP BY stage, user_id, first_name, last_name, gender, level
    UNION ALL SELECT stage, 'songs', NULL FROM listed
        GROUP BY stage, song_id, title, artist_id, year, duration
    UNION ALL SELECT stage, 'artists', NULL
    FROM (SELECT DISTINCT stage, COLUMNS('^artist_') FROM listed)
    UNION ALL SELECT stage, 'time', NULL FROM logged GROUP BY stage, ts // 1000
)
SELECT table_name,
       count(*) FILTER (stage = 'before') AS n_before,
       count(*) FILTER (stage = 'after') AS n_after,
       CASE table_name WHEN 'songplays' THEN count(song_id) FILTER (stage = 'after') END AS n_matched
FROM unnest([
    'staging_events', 'staging_songs', 'songplays', 'users', 'songs', 'artists', 'time',
    'log_rejects', 'song_rejects']) AS tables (table_name)
LEFT JOIN held ON name = table_name
GROUP BY table_name
