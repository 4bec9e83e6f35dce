-- uses: event_calendar
SELECT hour, count(*) AS n_events FROM event_calendar GROUP BY hour
