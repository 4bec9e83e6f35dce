SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, level, count(*) AS n_plays,
       count(DISTINCT nullif(user_id, '')) AS n_users,
       coalesce(sum(CAST(length AS DOUBLE)), 0) AS play_seconds, bool_or(is_new) AS changed
FROM (
    SELECT DISTINCT *, false AS is_new FROM staging_events
    UNION ALL SELECT *, true FROM (FROM next_events EXCEPT FROM staging_events)
)
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
