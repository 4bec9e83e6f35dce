-- uses: parsed_log
SELECT file_path, line_no, item_in_session, length, registration, session_id, status, ts,
       column_name
FROM parsed_log WHERE reason IS DISTINCT FROM 'not_an_object'
