-- uses: plays
SELECT * FROM plays
WHERE NOT EXISTS (
    SELECT 1 FROM staging_songs
    WHERE title = song AND artist_name = artist AND abs(length - duration) < 2
)
