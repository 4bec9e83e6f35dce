-- uses: facts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS n
    FROM (
        SELECT DISTINCT user_id, session_id, song_id FROM facts
        WHERE song_id IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
    )
)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b USING (user_id, session_id)
WHERE a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.n, b.n HAVING count(*) >= 3
