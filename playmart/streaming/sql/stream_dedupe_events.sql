FROM staging_events UNION FROM next_events
