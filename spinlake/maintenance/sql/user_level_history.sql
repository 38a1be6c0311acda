WITH changes AS (
    SELECT user_id, start_time, max(level) AS level
    FROM deliveries WHERE user_id <> '' AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, start_time
    QUALIFY max(level)
        IS DISTINCT FROM lag(max(level)) OVER (PARTITION BY user_id ORDER BY start_time)
)
SELECT user_id, (row_number() OVER history)::INT AS version, level, start_time AS valid_from,
       lead(start_time) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY user_id ORDER BY start_time)
