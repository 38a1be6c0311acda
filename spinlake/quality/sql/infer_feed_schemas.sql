WITH fields AS (
    SELECT feed, field,
           nullif(replace(json_type(record -> field), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM (
        SELECT feed, record, unnest(list_distinct(json_keys(record))) AS field
        FROM raw_lines WHERE is_taken
    )
)
SELECT feed, field,
       CASE string_agg(DISTINCT kind, ' ' ORDER BY kind)
           WHEN 'BIGINT' THEN 'bigint'
           WHEN 'BIGINT DOUBLE' THEN 'double'
           WHEN 'DOUBLE' THEN 'double'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'OBJECT' THEN 'struct'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'string'
       END AS data_type,
       count(*) AS present, count(kind) AS filled,
       if(
           feed = 'song',
           field IN ('song_id', 'title', 'artist_id', 'artist_name', 'duration', 'year',
                     'num_songs', 'artist_location', 'artist_latitude', 'artist_longitude'),
           field IN ('userId', 'firstName', 'lastName', 'gender', 'level', 'page', 'ts', 'song',
                     'artist', 'length', 'sessionId', 'location', 'userAgent')
       ) AS declared
FROM fields GROUP BY feed, field
