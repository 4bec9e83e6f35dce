-- uses: build_artists
SELECT * FROM build_artists
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY name, location, latitude, longitude) = 1
