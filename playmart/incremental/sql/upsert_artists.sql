WITH votes AS (
    SELECT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude, delivery, count(*) AS n
    FROM (SELECT *, 1 AS delivery FROM staging_songs UNION ALL SELECT *, 2 FROM next_songs)
    WHERE artist_id IS NOT NULL GROUP BY ALL
), chosen AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY artist_id, delivery ORDER BY n DESC, name, location, latitude, longitude
    ) = 1
)
SELECT * EXCLUDE (delivery, n), CASE
    WHEN min(delivery) OVER artist = 2 THEN 'inserted'
    WHEN count(DISTINCT (name, location, latitude, longitude)) OVER artist = 2 THEN 'updated'
    ELSE 'unchanged' END AS action
FROM chosen
WINDOW artist AS (PARTITION BY artist_id)
QUALIFY delivery = max(delivery) OVER artist
