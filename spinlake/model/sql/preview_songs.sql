SELECT * FROM songs ORDER BY ALL NULLS LAST LIMIT 3
