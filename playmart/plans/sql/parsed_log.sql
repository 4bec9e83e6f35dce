-- uses: log_objects
WITH keys AS (
    SELECT list('/' || regexp_extract(json_path, '''(.*)''', 1) ORDER BY path_no) AS pointers
    FROM log_paths
), texts AS (
    SELECT *, [json_extract_string(object, pointer) FOR pointer IN pointers] AS v
    FROM log_objects, keys
), whole AS (
    SELECT *, [CASE WHEN TRY_CAST(x AS DOUBLE) % 1 = 0 THEN x END FOR x IN v] AS w FROM texts
), typed AS (
    SELECT file_path, line_no, delivered_at, object, v,
           v[1] AS artist, v[2] AS auth, v[3] AS first_name, v[4] AS gender,
           TRY_CAST(w[5] AS INTEGER) AS item_in_session, v[6] AS last_name,
           CAST(TRY_CAST(v[7] AS DOUBLE) AS FLOAT) AS length,
           v[8] AS level, v[9] AS location, v[10] AS method, v[11] AS page,
           TRY_CAST(v[12] AS DOUBLE) AS registration, TRY_CAST(w[13] AS BIGINT) AS session_id,
           v[14] AS song, TRY_CAST(w[15] AS INTEGER) AS status, TRY_CAST(w[16] AS BIGINT) AS ts,
           v[17] AS user_agent, v[18] AS user_id
    FROM whole
)
SELECT * EXCLUDE (object, v),
       CASE WHEN v[5] <> '' AND item_in_session IS NULL THEN 'item_in_session'
            WHEN v[7] <> '' AND length IS NULL THEN 'length'
            WHEN v[12] <> '' AND registration IS NULL THEN 'registration'
            WHEN v[13] <> '' AND session_id IS NULL THEN 'session_id'
            WHEN v[15] <> '' AND status IS NULL THEN 'status'
            WHEN v[16] <> '' AND ts IS NULL THEN 'ts' END AS column_name,
       CASE WHEN object IS NULL THEN 'not_an_object'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM typed
