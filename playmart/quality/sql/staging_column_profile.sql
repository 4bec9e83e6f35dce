WITH cells AS (
    SELECT 'staging_events' AS table_name, * FROM (
        UNPIVOT (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))}
            FROM staging_events)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'staging_songs', * FROM (
        UNPIVOT (SELECT {'text': CAST(COLUMNS(*) AS VARCHAR), 'kind': typeof(COLUMNS(*))}
            FROM staging_songs)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
), typed AS (
    SELECT table_name, column_name, cell.text AS text, cell.kind = 'VARCHAR' AS is_text,
           CASE cell.kind WHEN 'VARCHAR' THEN NULL
                          WHEN 'FLOAT' THEN CAST(TRY_CAST(cell.text AS FLOAT) AS DOUBLE)
                          ELSE TRY_CAST(cell.text AS DOUBLE) END AS number
    FROM cells
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct,
       CASE WHEN is_text THEN count(*) FILTER (text = '') END AS n_empty,
       CASE WHEN is_text THEN CAST(max(length(text)) AS INTEGER) END AS max_chars,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM typed GROUP BY table_name, column_name, is_text
