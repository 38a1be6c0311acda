SELECT date_trunc('hour', start_time) AS hour_start, level, count(*) AS plays,
       sum(if(length > 0, length, 0)) AS seconds
FROM on_time_events WHERE page = 'NextSong' GROUP BY ALL
