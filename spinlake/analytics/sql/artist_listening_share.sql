SELECT year, month, artist_id, count(*) AS plays, sum(length) AS seconds,
       sum(if(level = 'paid', length, 0)) AS paid_seconds,
       sum(length) / sum(sum(length)) OVER (PARTITION BY year, month) AS time_share
FROM (SELECT DISTINCT * FROM identified_plays WHERE ts IS NOT NULL AND length > 0)
GROUP BY year, month, artist_id
