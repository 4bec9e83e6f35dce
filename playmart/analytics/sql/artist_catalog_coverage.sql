-- uses: facts
WITH songs AS (
    SELECT artist_id, song_id, count(start_time) AS n
    FROM (SELECT DISTINCT artist_id, song_id FROM staging_songs)
    LEFT JOIN facts USING (artist_id, song_id)
    WHERE artist_id IS NOT NULL AND song_id IS NOT NULL
    GROUP BY ALL
)
SELECT artist_id, count(*) AS n_songs, count(*) FILTER (n = 0) AS n_unplayed,
       CAST(sum(n) AS BIGINT) AS n_facts,
       first(song_id ORDER BY n DESC, song_id) FILTER (n > 0) AS top_song_id,
       max(n) / nullif(sum(n), 0) AS top_song_share
FROM songs GROUP BY artist_id
