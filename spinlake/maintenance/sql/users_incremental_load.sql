SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM deliveries WHERE page = 'NextSong' AND user_id IS NOT NULL
