-- uses: parsed_log
SELECT file_path, count(*) FILTER (reason IS NULL) AS n_loaded, count(reason) AS n_bad,
       count(*) FILTER (reason IS NULL AND page = 'NextSong') AS n_plays,
       min(ts) FILTER (reason IS NULL) AS min_ts, max(ts) FILTER (reason IS NULL) AS max_ts
FROM parsed_log GROUP BY file_path
