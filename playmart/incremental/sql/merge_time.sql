SELECT start_time,
       CAST(hour(start_time) AS SMALLINT) AS hour,
       CAST(day(start_time) AS SMALLINT) AS day,
       CAST(week(start_time) AS SMALLINT) AS week,
       CAST(month(start_time) AS SMALLINT) AS month,
       CAST(year(start_time) AS SMALLINT) AS year,
       CAST(dayofweek(start_time) AS SMALLINT) AS weekday
FROM (
    SELECT make_timestamp(ts // 1000 * 1000000) AS start_time FROM next_events WHERE ts IS NOT NULL
    EXCEPT SELECT make_timestamp(ts // 1000 * 1000000) FROM staging_events
)
