WITH cells AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (file_date, length))::VARCHAR, (length + 0)::VARCHAR AS length
        FROM event_log
    )
    UNPIVOT INCLUDE NULLS (cell FOR field IN (*))
),
fields AS (
    SELECT column_name AS field, column_type FROM (DESCRIBE event_log) WHERE field <> 'file_date'
)
SELECT field, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(n) FILTER (cell = ''), 0)::BIGINT AS empties, count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_chars
FROM fields LEFT JOIN (SELECT field, cell, count(*) AS n FROM cells GROUP BY ALL) USING (field)
GROUP BY field
