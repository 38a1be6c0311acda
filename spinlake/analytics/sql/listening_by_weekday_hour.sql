SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour, count(start_time) AS plays,
       count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT nullif(user_id, '')) AS listeners
FROM range(168) week(slot)
LEFT JOIN songplays ON dayofweek(start_time) * 24 + hour(start_time) = slot
GROUP BY slot
