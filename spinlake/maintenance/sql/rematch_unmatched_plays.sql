WITH fixes AS (
    SELECT DISTINCT ON (title, artist_name, duration)
           title AS song, artist_name AS artist, duration AS length, song_id, artist_id
    FROM song_feed_delta WHERE song_id IS NOT NULL ORDER BY file_date DESC, song_id, artist_id
)
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, year, month
FROM (FROM plays ANTI JOIN tracks USING (song, artist, length))
JOIN fixes USING (song, artist, length)
