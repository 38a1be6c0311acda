WITH pauses AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause
    FROM on_time_events WHERE page = 'NextSong' AND user_id <> ''
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY ts) AS spell
    FROM pauses
)
SELECT user_id, min(start_time) AS first_play, max(start_time) AS last_play, count(*) AS plays,
       sum(if(length > 0, length, 0)) AS seconds
FROM numbered GROUP BY user_id, spell
