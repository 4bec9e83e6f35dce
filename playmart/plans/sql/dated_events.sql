SELECT *,
       make_timestamp(ts // 1000 * 1000000) AS start_time,
       CAST(make_timestamp(ts * 1000) AS DATE) AS event_date
FROM staging_events
