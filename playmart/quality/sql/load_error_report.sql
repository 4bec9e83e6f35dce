-- uses: parsed_log, parsed_songs
SELECT 'log' AS source, file_path, line_no, reason, column_name FROM parsed_log
WHERE reason IS NOT NULL
UNION ALL
SELECT 'song', file_path, line_no, reason, column_name FROM parsed_songs WHERE reason IS NOT NULL
