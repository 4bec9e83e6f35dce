-- uses: event_calendar
SELECT week, count(*) AS n_events FROM event_calendar GROUP BY week
