WITH positions AS (
    SELECT DISTINCT user_id, session_id, item_in_session AS item
    FROM staging_events WHERE user_id <> '' AND session_id IS NOT NULL
        AND item_in_session IS NOT NULL
), linked AS (
    SELECT *, lag(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS before
    FROM positions
)
SELECT user_id, session_id, before + 1 AS first_missing, item - 1 AS last_missing,
       CAST(item AS BIGINT) - before - 1 AS n_missing
FROM linked WHERE n_missing > 0
