WITH counts AS (
    SELECT p.user_id, count(*) AS song_plays
    FROM lake p LEFT JOIN lake s ON s.table_name = 'songs' AND s.song_id = p.song_id
    WHERE p.table_name = 'songplays' GROUP BY ALL
)
SELECT DISTINCT user_id, first_name, last_name, song_plays
FROM lake JOIN counts USING (user_id) WHERE table_name = 'users'
