-- uses: facts_by_load
SELECT CAST(start_time AS DATE) AS play_date, count(*) AS n_facts,
       count(DISTINCT user_id) AS n_users,
       count(*) FILTER (load_no = 2) AS n_added, n_added > 0 AS rewritten
FROM facts_by_load GROUP BY 1
