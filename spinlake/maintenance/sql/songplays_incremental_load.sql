SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, year, month
FROM (
    SELECT * FROM plays
    UNION ALL
    SELECT * FROM new_plays n WHERE NOT EXISTS (FROM plays p WHERE p IS NOT DISTINCT FROM n)
) LEFT JOIN tracks USING (song, artist, length)
