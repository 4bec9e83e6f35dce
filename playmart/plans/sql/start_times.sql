-- uses: dated_events
SELECT ts, start_time FROM dated_events
