-- uses: facts
WITH weekly AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, artist_id,
           count(*) AS n_facts
    FROM facts WHERE artist_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT week_start,
           CAST(row_number() OVER (PARTITION BY week_start ORDER BY n_facts DESC, artist_id)
               AS INTEGER) AS rank,
           artist_id, n_facts, n_facts / sum(n_facts) OVER (PARTITION BY week_start) AS share
    FROM weekly
)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier ON earlier.artist_id = ranked.artist_id
    AND earlier.week_start = ranked.week_start - 7
WHERE ranked.rank <= 20
