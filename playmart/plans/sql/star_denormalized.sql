-- uses: facts, build_users, build_songs, least_artists
WITH least_users AS (
    SELECT * FROM build_users
    QUALIFY row_number() OVER (PARTITION BY user_id, level ORDER BY first_name, last_name,
        gender) = 1
), least_songs AS (
    SELECT * FROM build_songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY title, artist_id, year, duration) = 1
)
SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id,
       u.first_name, u.last_name, u.gender, s.title, s.year,
       a.name AS artist_name, a.location AS artist_location,
       CAST(hour(start_time) AS SMALLINT) AS hour,
       CAST(dayofweek(start_time) AS SMALLINT) AS weekday
FROM facts f
LEFT JOIN least_users u ON u.user_id = f.user_id AND u.level = f.level
LEFT JOIN least_songs s ON s.song_id = f.song_id
LEFT JOIN least_artists a ON a.artist_id = f.artist_id
