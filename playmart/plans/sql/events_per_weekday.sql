-- uses: event_calendar
SELECT weekday, count(*) AS n_events FROM event_calendar GROUP BY weekday
