-- uses: facts
SELECT row_number() OVER (
           ORDER BY start_time, user_id, level NULLS FIRST, song_id NULLS FIRST,
           artist_id NULLS FIRST,
                    session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST
       ) AS songplay_id, *
FROM facts
