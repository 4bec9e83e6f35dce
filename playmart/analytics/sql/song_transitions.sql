-- uses: session_steps
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_artist, from_song)
           AS probability
FROM (SELECT *, count(*) AS n_transitions FROM session_steps WHERE from_song IS NOT NULL
    GROUP BY ALL)
