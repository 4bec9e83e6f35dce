WITH seen AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts, is_old
    FROM (SELECT *, true AS is_old FROM staging_events UNION ALL SELECT *, false FROM next_events)
    WHERE ts IS NOT NULL AND user_id <> ''
), old_rows AS (
    SELECT DISTINCT ON (user_id) * FROM seen WHERE is_old
    ORDER BY last_ts DESC, level DESC, first_name DESC, last_name DESC, gender DESC
), new_rows AS (
    SELECT DISTINCT ON (user_id) * EXCLUDE (is_old) FROM seen
    ORDER BY last_ts DESC, level DESC, first_name DESC, last_name DESC, gender DESC
)
SELECT n.*, CASE
    WHEN o.user_id IS NULL THEN 'inserted'
    WHEN (n.first_name, n.last_name, n.gender, n.level)
        IS DISTINCT FROM (o.first_name, o.last_name, o.gender, o.level) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM new_rows n LEFT JOIN old_rows o ON o.user_id = n.user_id
