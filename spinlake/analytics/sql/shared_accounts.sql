SELECT user_id, count(*) AS active_slots, count(*) FILTER (sessions > 1) AS shared_slots,
       max(sessions) AS peak_sessions
FROM (
    SELECT user_id, time_bucket(INTERVAL 5 MINUTE, start_time),
           count(DISTINCT session_id) AS sessions
    FROM listener_plays WHERE session_id IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING peak_sessions > 1
