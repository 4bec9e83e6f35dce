WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id,
           nullif(regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g'), '') AS name
    FROM staging_songs WHERE artist_id IS NOT NULL
), reachable AS (
    SELECT artist_id, artist_id AS other FROM credits
    UNION
    SELECT reachable.artist_id, b.artist_id
    FROM reachable JOIN credits a ON a.artist_id = other JOIN credits b ON b.name = a.name
)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable
GROUP BY artist_id
