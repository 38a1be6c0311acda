WITH steps AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts, page) AS to_page
    FROM (SELECT DISTINCT user_id, session_id, ts, page FROM app_events)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM steps GROUP BY from_page, to_page
