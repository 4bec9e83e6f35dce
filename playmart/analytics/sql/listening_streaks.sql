-- uses: active_days
WITH streaks AS (
    SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER)
                   AS streak
        FROM active_days
    )
    GROUP BY user_id, streak
)
SELECT user_id, CAST(sum(n) AS INTEGER) AS active_days, CAST(count(*) AS INTEGER) AS n_streaks,
       CAST(max(n) AS INTEGER) AS longest_days,
       first(first_day ORDER BY n DESC, first_day) AS longest_start,
       first(last_day ORDER BY n DESC, first_day) AS longest_end
FROM streaks GROUP BY user_id
