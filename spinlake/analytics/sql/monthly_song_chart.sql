WITH chart AS (
    SELECT year, month, song_id, count(*) AS plays,
           count(DISTINCT nullif(user_id, '')) AS listeners,
           row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, song_id) AS position
    FROM identified_plays WHERE song_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY year, month, song_id QUALIFY position <= 20
)
SELECT c.year, c.month, c.position::INT AS position, c.song_id,
       (SELECT min(title) FROM songs WHERE song_id = c.song_id) AS title,
       c.plays, c.listeners, p.position::INT AS previous_position
FROM chart c
LEFT JOIN chart p ON p.song_id = c.song_id AND p.year * 12 + p.month + 1 = c.year * 12 + c.month
