SELECT user_id, first_name, last_name, gender, level, first_ts, last_ts, plays
FROM latest_profiles
JOIN (SELECT user_id, min(ts) AS first_ts, count(*) AS plays FROM plays GROUP BY ALL)
    USING (user_id)
WHERE NOT is_new
