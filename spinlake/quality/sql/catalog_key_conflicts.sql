SELECT 'song_id' AS kind, song_id, NULL AS title, NULL AS artist_name, NULL AS duration,
       count(*) AS records, count(DISTINCT s) AS variants, count(DISTINCT song_id) AS song_ids
FROM song_feed s WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'track', NULL, title, artist_name, duration,
       count(*), count(DISTINCT s), count(DISTINCT song_id)
FROM song_feed s WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
GROUP BY title, artist_name, duration HAVING count(*) > 1
