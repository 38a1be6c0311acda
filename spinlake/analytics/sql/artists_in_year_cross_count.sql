SELECT artist_name, sum(kept)::BIGINT AS n
FROM (SELECT count(*) AS kept FROM enriched WHERE year = 2018) LEFT JOIN artists ON true
WHERE kept > 0 GROUP BY ALL
