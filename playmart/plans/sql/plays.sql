-- uses: dated_events
SELECT *, row_number() OVER () AS play_no FROM dated_events WHERE page = 'NextSong'
