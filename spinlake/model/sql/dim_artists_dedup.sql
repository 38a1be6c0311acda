SELECT artist_id, min(artist_name) OVER artist AS artist_name,
       artist_location, artist_latitude, artist_longitude,
       count(*) OVER artist AS records, count(DISTINCT song_id) OVER artist AS songs
FROM song_feed WHERE artist_id IS NOT NULL
WINDOW artist AS (PARTITION BY artist_id)
QUALIFY row_number() OVER (
    artist ORDER BY artist_latitude IS NULL OR artist_longitude IS NULL,
                    artist_location, artist_latitude, artist_longitude
) = 1
