WITH missed AS (
    SELECT song, artist, length, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM plays ANTI JOIN tracks USING (song, artist, length) GROUP BY ALL
)
SELECT song, artist, length,
       CASE
           WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_key'
           WHEN NOT EXISTS (FROM song_feed WHERE artist_name = artist) THEN 'unknown_artist'
           WHEN NOT EXISTS (FROM song_feed WHERE artist_name = artist AND title = song)
               THEN 'unknown_title'
           ELSE 'length_differs'
       END AS reason,
       plays, listeners
FROM missed
