-- uses: facts, least_artists
SELECT start_time, user_id, artist_id, name FROM facts LEFT JOIN least_artists USING (artist_id)
