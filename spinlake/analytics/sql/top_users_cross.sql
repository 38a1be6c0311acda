SELECT user_id, count(*) * (SELECT greatest(count(*), 1) FROM artists) AS play_rows
FROM enriched GROUP BY user_id
