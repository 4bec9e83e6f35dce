-- uses: parsed_log
SELECT * EXCLUDE (file_path, line_no, delivered_at, column_name, reason)
FROM parsed_log WHERE reason IS NULL
