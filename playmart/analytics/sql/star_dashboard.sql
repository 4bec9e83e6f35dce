-- uses: star_denormalized
WITH sliced AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, user_id,
           unnest(['level', 'gender', 'year', 'artist_name', 'artist_location', 'hour']) AS panel,
           unnest([level, gender, CAST(year AS VARCHAR), artist_name, artist_location,
                   CAST(hour AS VARCHAR)]) AS member
    FROM star_denormalized
), cells AS (
    SELECT week_start, panel, member, count(*) AS n_facts,
           count(DISTINCT nullif(user_id, '')) AS n_users
    FROM sliced GROUP BY ALL
)
SELECT c.*,
       CAST(c.n_facts / sum(c.n_facts) OVER (PARTITION BY c.week_start, c.panel) AS DOUBLE) AS share,
       coalesce(p.n_facts, 0) AS previous_facts
FROM cells c
LEFT JOIN cells p ON p.week_start = c.week_start - 7 AND p.panel = c.panel
    AND p.member IS NOT DISTINCT FROM c.member
