-- uses: facts
SELECT grouping(level) = 1 AS all_levels, grouping(gender) = 1 AS all_genders, level, gender,
       count(*) AS n_facts, count(DISTINCT user_id) AS n_users, n_facts / n_users AS facts_per_user
FROM facts JOIN (SELECT user_id, min(gender) AS gender FROM staging_events
    GROUP BY user_id) USING (user_id)
GROUP BY CUBE (level, gender) HAVING count(*) > 0
