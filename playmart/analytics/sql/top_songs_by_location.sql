-- uses: facts
WITH counted AS (
    SELECT location, song_id, count(*) AS n_facts
    FROM facts WHERE song_id IS NOT NULL AND location <> '' GROUP BY ALL
)
SELECT location,
       CAST(row_number() OVER (PARTITION BY location ORDER BY n_facts DESC, song_id) AS INTEGER)
           AS rank,
       song_id, n_facts, n_facts / sum(n_facts) OVER (PARTITION BY location) AS share,
       share / (sum(n_facts) OVER (PARTITION BY song_id) / sum(n_facts) OVER ()) AS lift
FROM counted QUALIFY rank <= 3
