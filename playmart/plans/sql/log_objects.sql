SELECT file_path, line_no, delivered_at, line AS text,
       CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
           AS object
FROM log_lines
WHERE starts_with(file_path, 'log_data') AND regexp_matches(line, '\S')
