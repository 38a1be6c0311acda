WITH dimensions AS (SELECT unnest(['songs', 'artists', 'users', 'time']) AS dimension),
keyed AS (
    SELECT dimension, table_name,
           CASE dimension WHEN 'songs' THEN song_id WHEN 'artists' THEN artist_id
                          WHEN 'users' THEN user_id ELSE start_time::VARCHAR END AS id
    FROM dimensions JOIN lake ON table_name IN (dimension, 'songplays')
),
facts AS (
    SELECT *, count(id) FILTER (table_name = dimension) OVER (PARTITION BY dimension, id) AS met
    FROM keyed QUALIFY table_name = 'songplays'
)
SELECT dimension, count(table_name) AS fact_rows, count(table_name) - count(id) AS without_key,
       count(id) FILTER (met = 0) AS orphaned, count(id) FILTER (met > 1) AS multiplied
FROM dimensions LEFT JOIN facts USING (dimension) GROUP BY ALL
