SELECT year, month, count(*) AS row_count FROM songplays GROUP BY ALL
