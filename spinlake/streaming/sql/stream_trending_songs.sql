WITH windowed AS (
    SELECT epoch_ms((ts // 21600000 - unnest([0, 1, 2, 3])) * 21600000) AS window_start,
           song, artist
    FROM on_time_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song, artist))::INT
           AS position,
       song, artist, count(*) AS plays
FROM windowed GROUP BY window_start, song, artist QUALIFY position <= 5
