WITH chosen AS (
    SELECT song_id, title, artist_id, year, duration, delivery
    FROM (SELECT *, 1 AS delivery FROM staging_songs UNION ALL SELECT *, 2 FROM next_songs)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, delivery ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
    ) = 1
)
SELECT * EXCLUDE (delivery), CASE
    WHEN min(delivery) OVER song = 2 THEN 'inserted'
    WHEN count(DISTINCT (title, artist_id, year, duration)) OVER song = 2 THEN 'updated'
    ELSE 'unchanged' END AS action
FROM chosen
WINDOW song AS (PARTITION BY song_id)
QUALIFY delivery = max(delivery) OVER song
