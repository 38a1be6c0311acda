WITH days AS (
    SELECT *, play_date - lag(play_date) OVER (PARTITION BY user_id ORDER BY play_date) - 1 AS idle
    FROM (SELECT DISTINCT user_id, play_date FROM listener_plays)
),
numbered AS (
    SELECT *, count(nullif(idle, 0)) OVER (PARTITION BY user_id ORDER BY play_date) AS streak
    FROM days
),
measured AS (SELECT *, count(*) OVER (PARTITION BY user_id, streak) AS span FROM numbered)
SELECT user_id, count(*) AS active_days, max(streak) + 1 AS streaks,
       max(span)::INT AS longest_streak,
       first(play_date ORDER BY span DESC, play_date) AS streak_start,
       coalesce(max(idle), 0)::INT AS longest_gap
FROM measured GROUP BY ALL
