-- uses: plays
SELECT * FROM plays WHERE ts IS NOT NULL AND user_id <> ''
