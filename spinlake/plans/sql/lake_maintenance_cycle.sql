WITH fixes AS (
    SELECT DISTINCT ON (title, artist_name, duration)
           title AS song, artist_name AS artist, duration AS length, song_id, artist_id
    FROM song_feed_delta WHERE song_id IS NOT NULL ORDER BY file_date DESC, song_id, artist_id
), kept_plays AS (
    FROM (
        FROM plays
        UNION ALL
        FROM new_plays n
        WHERE (year = 2018 AND month = 12) OR NOT EXISTS (FROM plays p WHERE p IS NOT DISTINCT FROM n)
    ) ANTI JOIN (FROM deliveries WHERE page = 'CloseAccount' AND user_id <> '') USING (user_id)
)
SELECT DISTINCT 'users' AS table_name, user_id, first_name, last_name, gender, level
FROM kept_plays WHERE user_id IS NOT NULL
UNION ALL BY NAME
SELECT 'songplays' AS table_name, start_time, user_id, level, song_id, artist_id, session_id,
       location, user_agent, year, month
FROM kept_plays
LEFT JOIN (FROM tracks UNION ALL FROM fixes ANTI JOIN tracks USING (song, artist, length))
USING (song, artist, length)
