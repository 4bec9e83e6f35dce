-- uses: facts
WITH placed AS (
    SELECT artist_id,
           CAST(floor(CAST(artist_latitude AS DOUBLE) / 5) * 5 AS INTEGER) AS cell_latitude,
           CAST(floor(CAST(artist_longitude AS DOUBLE) / 5) * 5 AS INTEGER) AS cell_longitude,
           (SELECT count(*) FROM facts WHERE facts.artist_id = staging_songs.artist_id) AS n
    FROM staging_songs
    WHERE artist_id IS NOT NULL AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY artist_latitude,
        artist_longitude) = 1
)
SELECT cell_latitude, cell_longitude, count(*) AS n_artists, CAST(sum(n) AS BIGINT) AS n_facts,
       first(artist_id ORDER BY n DESC, artist_id) AS top_artist_id
FROM placed GROUP BY ALL
