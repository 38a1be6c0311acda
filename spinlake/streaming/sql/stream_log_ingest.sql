SELECT file_path, count(*) FILTER (is_readable) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (NOT is_readable) AS rejected,
       max(ts) AS max_ts
FROM raw_events GROUP BY ALL
