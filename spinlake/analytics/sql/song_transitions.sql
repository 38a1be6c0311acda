WITH steps AS (
    SELECT song_id AS from_song_id,
           lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, song_id) AS to_song_id
    FROM (SELECT DISTINCT user_id, session_id, ts, song_id FROM identified_plays)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT from_song_id, to_song_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability
FROM steps WHERE to_song_id IS NOT NULL GROUP BY from_song_id, to_song_id
