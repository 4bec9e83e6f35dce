SELECT DISTINCT * FROM staging_events
QUALIFY NOT coalesce(user_id <> '' AND session_id IS NOT NULL AND item_in_session IS NOT NULL,
    false)
     OR row_number() OVER (
            PARTITION BY user_id, session_id, item_in_session
            ORDER BY ts, artist, auth, first_name, gender, last_name, length, level, location,
                     method, page, registration, song, status, user_agent
        ) = 1
