-- uses: facts
SELECT CAST(dayofweek(start_time) AS SMALLINT) AS weekday,
       CAST(hour(start_time) AS SMALLINT) AS hour,
       count(*) AS n_facts, count(*) FILTER (level = 'paid') AS n_paid,
       count(DISTINCT nullif(user_id, '')) AS n_users,
       count(*) / (SELECT count(*) FROM facts) AS share
FROM facts GROUP BY 1, 2
