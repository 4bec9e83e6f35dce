-- uses: song_objects
WITH texts AS (
    SELECT *, json_extract_string(object, [
        '/song_id', '/title', '/duration', '/year', '/artist_id', '/artist_name',
        '/artist_latitude', '/artist_longitude', '/artist_location', '/num_songs']) AS v
    FROM song_objects
), whole AS (
    SELECT *, [CASE WHEN TRY_CAST(x AS DOUBLE) % 1 = 0 THEN x END FOR x IN v] AS w,
              [CAST(TRY_CAST(x AS DOUBLE) AS FLOAT) FOR x IN [v[3], v[7], v[8]]] AS f
    FROM texts
), typed AS (
    SELECT file_path, line_no, object, v,
           v[1] AS song_id, v[2] AS title, f[1] AS duration, TRY_CAST(w[4] AS SMALLINT) AS year,
           v[5] AS artist_id, v[6] AS artist_name, f[2] AS artist_latitude,
           f[3] AS artist_longitude,
           v[9] AS artist_location, TRY_CAST(w[10] AS INTEGER) AS num_songs
    FROM whole
)
SELECT * EXCLUDE (object, v),
       CASE WHEN v[3] <> '' AND duration IS NULL THEN 'duration'
            WHEN v[4] <> '' AND year IS NULL THEN 'year'
            WHEN v[7] <> '' AND artist_latitude IS NULL THEN 'artist_latitude'
            WHEN v[8] <> '' AND artist_longitude IS NULL THEN 'artist_longitude'
            WHEN v[10] <> '' AND num_songs IS NULL THEN 'num_songs' END AS column_name,
       CASE WHEN object IS NULL THEN 'not_an_object'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM typed
