-- uses: listener_plays
WITH judged AS (
    SELECT artist, song, CAST(length AS DOUBLE) AS seconds, (
        SELECT min(e.ts) FROM staging_events e
        WHERE e.user_id = p.user_id AND e.session_id = p.session_id
          AND e.item_in_session = CAST(p.item_in_session AS BIGINT) + 1
    ) - ts AS heard_ms
    FROM listener_plays p
    WHERE song IS NOT NULL AND artist IS NOT NULL AND isfinite(length) AND length > 0
)
SELECT artist, song, count(*) AS n_judged, count(*) FILTER (heard_ms < 500 * seconds) AS n_skipped,
       n_skipped / n_judged AS skip_rate
FROM judged WHERE heard_ms >= 0 GROUP BY artist, song
