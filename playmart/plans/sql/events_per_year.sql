-- uses: event_calendar
SELECT year, count(*) AS n_events FROM event_calendar GROUP BY year
