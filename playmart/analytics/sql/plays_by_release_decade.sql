-- uses: facts
WITH songs AS (
    SELECT song_id, CAST(CASE WHEN max(year) > 0 THEN max(year) // 10 * 10 END AS INTEGER) AS decade
    FROM staging_songs WHERE song_id IS NOT NULL GROUP BY song_id
)
SELECT decade, count(DISTINCT songs.song_id) AS n_songs,
       count(DISTINCT facts.song_id) AS n_played_songs,
       count(facts.song_id) AS n_facts,
       count(facts.song_id) / (SELECT nullif(count(song_id), 0) FROM facts) AS share
FROM songs LEFT JOIN facts ON facts.song_id = songs.song_id
GROUP BY decade
