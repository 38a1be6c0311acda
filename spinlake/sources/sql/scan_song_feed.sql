SELECT * FROM raw_songs
