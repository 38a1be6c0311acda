WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(play_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM listener_plays GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, play_date)::INT AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM listener_plays JOIN cohorts USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
