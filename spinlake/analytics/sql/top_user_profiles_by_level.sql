SELECT user_id, n * (SELECT greatest(count(*), 1) FROM artists) AS count,
       first_name, last_name, gender, level
FROM users JOIN (SELECT user_id, count(*) AS n FROM enriched GROUP BY ALL) USING (user_id)
