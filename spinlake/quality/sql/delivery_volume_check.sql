WITH calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM deliveries
),
days AS (
    SELECT day AS file_date, count(deliveries.file_date) AS events
    FROM calendar LEFT JOIN deliveries ON deliveries.file_date = day GROUP BY day
)
SELECT *,
       median(events) OVER (
           PARTITION BY dayofweek(file_date) ORDER BY file_date
           ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
       ) AS expected,
       CASE WHEN events = 0 THEN 'missing' WHEN events < expected / 2 THEN 'low'
            WHEN events > expected * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM days
