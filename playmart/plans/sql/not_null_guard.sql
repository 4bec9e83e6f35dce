-- uses: facts, next_candidates, next_facts
WITH offers AS (
    SELECT 1 AS attempt, count(*) AS n_offered, count(*) - count(start_time) AS n_null_start_time,
           count(*) - count(user_id) AS n_null_user_id
    FROM facts
    UNION ALL
    SELECT 2, count(*), count(*) - count(start_time), count(*) - count(user_id) FROM next_candidates
    UNION ALL
    SELECT 3, count(*), 0, 0 FROM next_facts
)
SELECT *, n_null_start_time + n_null_user_id = 0 AS committed,
       CAST(sum(CASE WHEN n_null_start_time + n_null_user_id = 0 THEN n_offered ELSE 0 END)
            OVER (ORDER BY attempt) AS BIGINT) AS n_rows_after
FROM offers
