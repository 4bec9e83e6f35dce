-- uses: event_calendar
SELECT day, count(*) AS n_events FROM event_calendar GROUP BY day
