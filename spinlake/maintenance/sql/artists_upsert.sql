WITH records AS (
    SELECT *, artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL AS located
    FROM (FROM song_feed UNION ALL BY NAME FROM song_feed_delta) WHERE artist_id IS NOT NULL
)
SELECT artist_id,
       first(artist_name ORDER BY file_date DESC NULLS LAST, artist_name)
           FILTER (artist_name <> '') AS artist_name,
       first(artist_location ORDER BY file_date DESC NULLS LAST, artist_location)
           FILTER (artist_location <> '') AS artist_location,
       first(artist_latitude ORDER BY file_date DESC NULLS LAST, artist_latitude, artist_longitude)
           FILTER (located) AS artist_latitude,
       first(artist_longitude ORDER BY file_date DESC NULLS LAST, artist_latitude, artist_longitude)
           FILTER (located) AS artist_longitude,
       count(file_date) = count(*) AS is_new
FROM records GROUP BY artist_id
