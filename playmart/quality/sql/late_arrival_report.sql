-- uses: parsed_log
WITH counted AS (
    SELECT CAST(delivered_at AS DATE) AS delivery_date,
           CAST(CAST(delivered_at AS DATE) - CAST(make_timestamp(ts * 1000) AS DATE) AS INTEGER)
               AS days_late,
           count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays
    FROM parsed_log WHERE reason IS NULL GROUP BY ALL
)
SELECT *, n_events / sum(n_events) OVER (PARTITION BY delivery_date) AS share FROM counted
