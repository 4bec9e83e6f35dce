WITH declared (table_name, definition) AS (VALUES
    ('staging_events', 'artist string, auth string, first_name string, gender string, '
        || 'item_in_session int, last_name string, length float, level string, location string, '
        || 'method string, page string, registration double, session_id bigint, song string, '
        || 'status int, ts bigint, user_agent string, user_id string'),
    ('staging_songs', 'song_id string, title string, duration float, year smallint, '
        || 'artist_id string, artist_name string, artist_latitude float, artist_longitude float, '
        || 'artist_location string, num_songs int'),
    ('songplays', 'songplay_id bigint, start_time timestamp_ntz, user_id string, level string, '
        || 'song_id string, artist_id string, session_id bigint, location string, user_agent string'),
    ('users', 'user_id string, first_name string, last_name string, gender string, level string'),
    ('songs', 'song_id string, title string, artist_id string, year smallint, duration float'),
    ('artists', 'artist_id string, name string, location string, latitude float, longitude float'),
    ('time', 'start_time timestamp_ntz, hour smallint, day smallint, week smallint, '
        || 'month smallint, year smallint, weekday smallint')
)
SELECT table_name, CAST(column_no AS INTEGER) AS column_no,
       split_part(item, ' ', 1) AS column_name, split_part(item, ' ', 2) AS data_type,
       CAST(0 AS BIGINT) AS n_rows
FROM declared, unnest(string_split(definition, ', ')) WITH ORDINALITY AS items (item, column_no)
