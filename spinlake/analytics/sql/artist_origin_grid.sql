WITH homes AS (
    SELECT min([artist_latitude, artist_longitude])
               FILTER (abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180) AS home,
           (SELECT count(*) FROM identified_plays p WHERE p.artist_id = a.artist_id) AS n
    FROM artists a WHERE a.artist_id <> '' GROUP BY a.artist_id
)
SELECT (floor(home[1] / 5) * 5)::INT AS cell_latitude,
       (floor(home[2] / 5) * 5)::INT AS cell_longitude,
       count(*) AS artists, sum(n)::BIGINT AS plays
FROM homes GROUP BY ALL
