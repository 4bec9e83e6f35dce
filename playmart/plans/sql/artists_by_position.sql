-- uses: build_artists
SELECT * FROM build_artists
