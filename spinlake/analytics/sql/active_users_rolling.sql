WITH active AS (
    SELECT DISTINCT user_id, play_date, min(play_date) OVER (PARTITION BY user_id) AS first_date
    FROM listener_plays
)
SELECT activity_date, count(*) FILTER (play_date = activity_date) AS daily_users,
       count(DISTINCT user_id) FILTER (play_date > activity_date - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       count(*) FILTER (first_date = activity_date) AS new_users,
       daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT play_date AS activity_date FROM active)
JOIN active ON play_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
