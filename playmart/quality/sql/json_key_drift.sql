-- uses: log_objects, song_objects
WITH objects AS (
    SELECT 'log' AS source, object FROM log_objects
    UNION ALL SELECT 'song', object FROM song_objects
), counted AS (
    SELECT source, entry.key AS json_key,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
                ELSE 'number' END AS json_type,
           count(*) AS n_records
    FROM objects, json_each(object) AS entry
    GROUP BY ALL
)
SELECT *, CASE source
    WHEN 'log' THEN '$[''' || json_key || ''']' IN (SELECT json_path FROM log_paths)
    ELSE json_key IN (SELECT column_name FROM (DESCRIBE SELECT * FROM staging_songs)) END
        AS is_mapped
FROM counted
