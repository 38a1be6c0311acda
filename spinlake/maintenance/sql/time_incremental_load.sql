SELECT ts, start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
       week(start_time)::INT AS week, month, year, (dayofweek(start_time) + 1)::INT AS weekday,
       bool_and(is_new) AS inserted
FROM deliveries WHERE page = 'NextSong' GROUP BY ALL
