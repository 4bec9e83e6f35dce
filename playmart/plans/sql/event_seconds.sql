-- uses: dated_events
SELECT DISTINCT start_time FROM dated_events
