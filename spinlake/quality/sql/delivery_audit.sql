WITH dated AS (
    SELECT file_date, file_date - play_date AS delay,
           min(file_date) OVER (
               PARTITION BY user_id, first_name, last_name, gender, level, page, ts, song, artist,
                            length, session_id, location, user_agent
           ) AS first_date
    FROM deliveries
)
SELECT file_date, count(*) AS events, count(*) - count(delay) AS undated,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS same_day,
       count(*) FILTER (delay > 0) AS late, max(delay)::INT AS max_delay_days,
       count(*) FILTER (first_date < file_date) AS resent
FROM dated GROUP BY ALL
