-- uses: plays
WITH verdicts AS (
    SELECT 'level_valid' AS rule_name, level IN ('free', 'paid') AS ok FROM staging_events
    UNION ALL SELECT 'play_has_time', ts IS NOT NULL FROM plays
    UNION ALL SELECT 'play_has_user', user_id <> '' FROM plays
    UNION ALL SELECT 'play_has_names', song <> '' AND artist <> '' FROM plays
    UNION ALL SELECT 'play_length_positive', isfinite(length) AND length > 0 FROM plays
    UNION ALL SELECT 'song_has_ids', song_id <> '' AND artist_id <> '' FROM staging_songs
    UNION ALL SELECT 'duration_positive', isfinite(duration) AND duration > 0 FROM staging_songs
    UNION ALL SELECT 'coordinates_valid',
        (artist_latitude IS NULL AND artist_longitude IS NULL)
        OR (abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180)
    FROM staging_songs
)
SELECT rule_name, count(*) AS n_checked, count(*) FILTER (ok IS NOT TRUE) AS n_failed,
       n_failed = 0 AS passed
FROM verdicts GROUP BY rule_name
