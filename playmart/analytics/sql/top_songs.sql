-- uses: facts
WITH counted AS (
    SELECT song_id, count(*) AS n_facts, count(DISTINCT nullif(user_id, '')) AS n_users
    FROM facts WHERE song_id IS NOT NULL GROUP BY song_id
), names AS (
    SELECT song_id, min(title) AS title, min(artist_name) AS artist_name FROM staging_songs
    GROUP BY song_id
)
SELECT CAST(row_number() OVER (ORDER BY n_facts DESC, song_id) AS INTEGER) AS rank,
       song_id, title, artist_name, n_facts, n_users
FROM counted JOIN names USING (song_id)
QUALIFY rank <= 100
