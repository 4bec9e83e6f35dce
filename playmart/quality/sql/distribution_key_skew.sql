-- uses: facts, build_songs, build_time
WITH keys AS (
    SELECT 'songplays' AS table_name, 'user_id' AS column_name, user_id AS key FROM facts
    UNION ALL SELECT 'songs', 'artist_id', artist_id FROM build_songs
    UNION ALL SELECT 'time', 'year', CAST(year AS VARCHAR) FROM build_time
), sizes AS (
    SELECT *, count(*) AS n FROM keys GROUP BY ALL
)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (key IS NULL), 0) AS BIGINT) AS n_null_keys,
       count(key) AS n_keys,
       first(key ORDER BY n DESC, key) FILTER (key IS NOT NULL) AS top_key,
       max(n) FILTER (key IS NOT NULL) AS top_rows, top_rows / n_rows AS top_share,
       median(n) FILTER (key IS NOT NULL) AS median_rows
FROM sizes GROUP BY table_name, column_name HAVING count(key) > 0
