SELECT DISTINCT * FROM staging_songs
