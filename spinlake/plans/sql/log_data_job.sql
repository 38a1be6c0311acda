SELECT table_name, user_id, first_name, last_name, gender, level, ts, start_time, hour, day, week,
       month, year::INT AS year, weekday, song_id, artist_id, session_id, location, user_agent
FROM lake WHERE table_name IN ('users', 'time', 'songplays')
