SELECT user_id, count(*) AS play_count FROM songplays GROUP BY ALL
ORDER BY play_count DESC, user_id NULLS LAST LIMIT 20
