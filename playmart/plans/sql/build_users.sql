SELECT DISTINCT user_id, first_name, last_name, gender, level FROM staging_events
