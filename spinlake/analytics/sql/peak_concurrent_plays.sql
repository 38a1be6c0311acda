WITH timed AS (SELECT * FROM plays WHERE ts IS NOT NULL AND length > 0),
loads AS (
    SELECT *, sum(step) OVER (ORDER BY moment) AS running
    FROM (
        SELECT ts AS moment, 1 AS step, start_time, play_date FROM timed
        UNION ALL
        SELECT ts + ceil(length) * 1000, -1, NULL, NULL FROM timed
    )
)
SELECT play_date, count(*) AS plays, max(running)::BIGINT AS peak,
       first(start_time ORDER BY running DESC, start_time) AS peak_at
FROM loads WHERE step = 1 GROUP BY ALL
