SELECT year, month, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
       count(DISTINCT user_id) AS users_after
FROM deliveries LEFT JOIN tracks USING (song, artist, length)
WHERE page = 'NextSong' AND (NOT is_new OR (year = 2018 AND month = 12))
GROUP BY ALL
