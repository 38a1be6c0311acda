SELECT start_time, user_id, level, NULL::VARCHAR AS song_id, NULL::VARCHAR AS artist_id, session_id,
       location, user_agent, year, month
FROM plays ANTI JOIN tracks USING (song, artist, length)
