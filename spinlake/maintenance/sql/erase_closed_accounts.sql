WITH closed AS (
    SELECT DISTINCT user_id AS closed_id
    FROM app_events WHERE page = 'CloseAccount' AND user_id <> ''
)
SELECT table_name, year, month, count(closed_id) AS rows_removed,
       count(*) - count(closed_id) AS rows_left
FROM (
    SELECT 'songplays' AS table_name, year, month, user_id FROM songplays
    UNION ALL
    SELECT 'users', NULL, NULL, user_id FROM users
) LEFT JOIN closed ON user_id = closed_id
GROUP BY ALL
