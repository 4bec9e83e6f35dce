-- uses: event_calendar
SELECT month, count(*) AS n_events FROM event_calendar GROUP BY month
