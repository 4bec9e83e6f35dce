-- uses: facts
WITH dated AS (
    SELECT *, CAST(year(start_time) AS SMALLINT) AS year,
           CAST(month(start_time) AS SMALLINT) AS month,
           CAST(day(start_time) AS SMALLINT) AS day
    FROM facts
)
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
            ELSE 'total' END AS grain,
       year, month, day, count(*) AS n_facts, count(song_id) AS n_matched,
       count(DISTINCT nullif(user_id, '')) AS n_users, count(DISTINCT song_id) AS n_songs
FROM dated GROUP BY ROLLUP (year, month, day) HAVING count(*) > 0
