-- uses: active_days
WITH days AS (
    SELECT *, day = min(day) OVER (PARTITION BY user_id) AS is_first FROM active_days
)
SELECT play_date, count(*) FILTER (day = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (play_date - day < 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (day = play_date AND is_first) AS new_users,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
