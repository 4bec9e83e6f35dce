-- uses: plays
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (
        SELECT DISTINCT user_id, artist, song FROM plays
        WHERE artist IS NOT NULL AND song IS NOT NULL AND user_id <> ''
    )
    QUALIFY n >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b USING (artist, song)
WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING 5 * count(*) >= 2 * (a.n + b.n - count(*))
