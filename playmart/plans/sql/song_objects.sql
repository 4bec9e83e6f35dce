SELECT file_path, CAST(1 AS BIGINT) AS line_no, body AS text,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
           AS object
FROM song_files
WHERE starts_with(file_path, 'song_data') AND regexp_matches(body, '\S')
