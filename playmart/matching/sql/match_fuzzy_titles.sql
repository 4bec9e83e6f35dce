-- uses: unmatched_plays
-- DuckDB counts edits in bytes, so each pair's letters are first renamed to single bytes.
WITH pairs AS (
    SELECT play_no, song, artist, title, song_id, abs(length - duration) AS gap,
           list_distinct(string_split(song || title, '')) AS letters
    FROM unmatched_plays JOIN staging_songs ON artist_name = artist AND abs(length - duration) < 2
    WHERE song_id IS NOT NULL
), measured AS (
    SELECT *, array_to_string(letters, '') AS wide,
           array_to_string([chr(CAST(i AS INTEGER)) FOR i IN generate_series(1, len(letters))], '')
               AS narrow,
           levenshtein(translate(song, wide, narrow), translate(title, wide, narrow)) AS edits
    FROM pairs
), best AS (
    SELECT * FROM measured WHERE edits IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY edits, gap, song_id) = 1
)
SELECT song, artist, song_id, CAST(min(edits) AS INTEGER) AS edits, count(*) AS n_plays
FROM best GROUP BY ALL
