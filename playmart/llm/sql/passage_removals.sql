WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT doc_id, place, words[place] AS word,
        CASE WHEN place + 34 <= len(words) THEN array_to_string(words[place:place + 34], ' ') END AS passage
    FROM places
), judged AS (
    SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
