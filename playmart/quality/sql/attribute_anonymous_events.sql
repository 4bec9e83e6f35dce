WITH anonymous AS (
    SELECT *, row_number() OVER () AS event_no FROM staging_events WHERE coalesce(user_id, '') = ''
)
SELECT a.ts, a.session_id, a.item_in_session, a.page,
       seen.user_id AS resolved_user_id, seen.ts - a.ts AS gap_ms
FROM anonymous a
LEFT JOIN (SELECT * FROM staging_events WHERE user_id <> '') seen
    ON seen.session_id = a.session_id AND abs(CAST(seen.ts AS HUGEINT) - a.ts) <= 1800000
QUALIFY row_number() OVER (
    PARTITION BY event_no ORDER BY abs(seen.ts - a.ts), seen.ts DESC, seen.user_id) = 1
