-- uses: artist_descriptions
SELECT DISTINCT * FROM artist_descriptions
