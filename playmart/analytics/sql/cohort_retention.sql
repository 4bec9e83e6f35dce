-- uses: active_days
WITH weeks AS (
    SELECT user_id, CAST(date_trunc('week', day) AS DATE) AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM active_days
), sizes AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no,
       count(DISTINCT user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
