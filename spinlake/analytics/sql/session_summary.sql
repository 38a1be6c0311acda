SELECT user_id, session_id, min(start_time) AS started_at, max(start_time) AS ended_at,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY ts, page) AS entry_page, first(page ORDER BY ts DESC, page) AS exit_page
FROM (SELECT DISTINCT * EXCLUDE (file_date) FROM app_events)
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
