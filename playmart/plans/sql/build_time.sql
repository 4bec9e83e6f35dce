-- uses: event_calendar
SELECT DISTINCT * FROM event_calendar
