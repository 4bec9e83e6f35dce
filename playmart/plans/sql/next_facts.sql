-- uses: next_candidates
SELECT * FROM next_candidates WHERE start_time IS NOT NULL AND user_id IS NOT NULL
