WITH first_match AS (
    SELECT * FROM tracks
    QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY song_id, artist_id) = 1
)
SELECT row_number() OVER (
           ORDER BY ts, user_id, first_name, last_name, gender, level, song, artist, length,
                    session_id, location, user_agent
       ) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, year, month
FROM (SELECT DISTINCT * FROM plays) LEFT JOIN first_match USING (song, artist, length)
