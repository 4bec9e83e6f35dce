-- uses: plays
SELECT CASE WHEN contains(user_agent, '(') THEN nullif(trim(
           split_part(split_part(substr(user_agent, instr(user_agent, '(') + 1), ';', 1), ')', 1),
           ' '
       ), '') END AS platform,
       count(*) AS n_plays, count(DISTINCT nullif(user_id, '')) AS n_users,
       count(DISTINCT (user_id, session_id)) FILTER (user_id <> '' AND session_id IS NOT NULL)
           AS n_sessions,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM plays GROUP BY 1
