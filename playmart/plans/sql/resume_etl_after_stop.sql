-- uses: run_etl
SELECT table_name, n_rows,
       CASE WHEN table_name IN ('staging_events', 'staging_songs', 'songplays') THEN 1 ELSE 2 END
           AS committed_in_run,
       1 AS n_commits
FROM run_etl
