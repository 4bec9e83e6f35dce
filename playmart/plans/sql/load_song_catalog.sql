-- uses: parsed_songs
SELECT * EXCLUDE (file_path, line_no, column_name, reason) FROM parsed_songs WHERE reason IS NULL
