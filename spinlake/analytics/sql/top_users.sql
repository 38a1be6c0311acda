SELECT user_id, count(*) AS play_count, rank() OVER (ORDER BY count(*) DESC) AS user_rank
FROM songplays GROUP BY user_id
