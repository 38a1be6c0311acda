SELECT DISTINCT user_id, first_name, last_name,
       n * (SELECT greatest(count(*), 1) FROM artists) AS song_plays
FROM users JOIN (SELECT user_id, count(*) AS n FROM enriched GROUP BY ALL) USING (user_id)
