SELECT *
FROM users JOIN (SELECT user_id, count(*) AS song_plays FROM enriched GROUP BY ALL) USING (user_id)
