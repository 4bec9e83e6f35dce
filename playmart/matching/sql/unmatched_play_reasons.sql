-- uses: unmatched_plays
WITH explained AS (
    SELECT *, CASE
        WHEN song IS NULL OR artist IS NULL THEN 'missing_name'
        WHEN NOT EXISTS (SELECT 1 FROM staging_songs
            WHERE artist_name = artist) THEN 'unknown_artist'
        WHEN NOT EXISTS (SELECT 1 FROM staging_songs WHERE artist_name = artist AND title = song)
            THEN 'unknown_title'
        WHEN length IS NULL OR NOT EXISTS (
            SELECT 1 FROM staging_songs
            WHERE artist_name = artist AND title = song AND duration IS NOT NULL
        ) THEN 'missing_length'
        ELSE 'length_off' END AS reason
    FROM unmatched_plays
)
SELECT artist, song, reason, count(*) AS n_plays, count(DISTINCT nullif(user_id, '')) AS n_users
FROM explained GROUP BY ALL
