-- uses: parsed_log
SELECT file_path, count(line_no) AS n_records, count(reason) AS n_bad,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       CASE WHEN n_bad = 0 THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN n_bad = 0 THEN n_records ELSE 0 END AS n_loaded
FROM (SELECT DISTINCT file_path FROM log_lines WHERE starts_with(file_path, 'log_data'))
LEFT JOIN (SELECT file_path, line_no, reason FROM parsed_log) USING (file_path)
GROUP BY file_path
