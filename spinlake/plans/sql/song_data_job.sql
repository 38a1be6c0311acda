SELECT table_name, song_id, title, duration, artist_id, year, artist_name, artist_location,
       artist_latitude, artist_longitude, num_songs
FROM lake WHERE table_name IN ('songs', 'artists')
