WITH typed AS (
    SELECT *,
           if(feed = 'song', json_type(record, ['$.year', '$.num_songs']),
                             json_type(record, ['$.ts', '$.sessionId'])) AS wholes,
           if(feed = 'song',
              json_type(record, ['$.duration', '$.artist_latitude', '$.artist_longitude']),
              json_type(record, ['$.length'])) AS reals,
           ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'] AS no_numbers
    FROM raw_lines
)
SELECT feed, file_path, line_no,
       CASE
           WHEN NOT is_taken THEN 'stray_file'
           WHEN is_blank THEN 'blank'
           WHEN record IS NULL THEN 'malformed'
           WHEN list_has_any(wholes || reals, no_numbers) OR list_contains(wholes, 'DOUBLE')
               THEN 'wrong_type'
           WHEN feed = 'song' AND (record ->> 'song_id') || (record ->> 'artist_id') IS NULL
               THEN 'missing_key'
           WHEN feed = 'log' AND (record ->> 'page') = 'NextSong'
               AND (record ->> 'userId') || (record ->> 'ts') IS NULL THEN 'missing_key'
       END AS reason,
       raw_line
FROM typed WHERE reason IS NOT NULL
