WITH pairs AS (
    SELECT p.user_id, p.year, a.artist_name
    FROM lake p
    LEFT JOIN (FROM lake WHERE table_name = 'songs') s ON s.song_id = p.song_id
    LEFT JOIN (FROM lake WHERE table_name = 'artists') a ON true
    WHERE p.table_name = 'songplays'
), counts AS (SELECT user_id, count(*) AS play_rows FROM pairs GROUP BY ALL)
SELECT report, artist_name, user_id, first_name, last_name, gender, level, play_rows FROM (
    SELECT 'artists' AS report, artist_name, count(*) AS play_rows FROM pairs WHERE year = 2018 GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'users' AS report, * FROM counts
    UNION ALL BY NAME
    SELECT DISTINCT 'names' AS report, user_id, first_name, last_name, play_rows
    FROM lake JOIN counts USING (user_id) WHERE table_name = 'users'
    UNION ALL BY NAME
    SELECT 'profiles' AS report, user_id, first_name, last_name, gender, level, play_rows
    FROM lake JOIN counts USING (user_id) WHERE table_name = 'users'
)
