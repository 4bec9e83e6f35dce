-- uses: build_songs
SELECT artist_id, count(*) AS n_songs, max(duration) AS longest_duration
FROM build_songs GROUP BY artist_id
