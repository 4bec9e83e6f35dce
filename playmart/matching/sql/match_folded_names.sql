-- uses: unmatched_plays
SELECT song, artist, song_id, count(DISTINCT play_no) AS n_plays
FROM unmatched_plays
JOIN staging_songs
  ON regexp_replace(trim(lower(nfc_normalize(song)), ' '), ' +', ' ', 'g')
     = regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(nfc_normalize(artist)), ' '), ' +', ' ', 'g')
     = regexp_replace(trim(lower(nfc_normalize(artist_name)), ' '), ' +', ' ', 'g')
 AND abs(length - duration) < 2
WHERE song_id IS NOT NULL
GROUP BY ALL
