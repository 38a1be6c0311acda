SELECT table_name, if(table_name = 'artists', NULL, year) AS year, month, count(*) AS row_count
FROM lake GROUP BY ALL
