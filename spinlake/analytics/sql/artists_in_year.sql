SELECT artist_name, count(*) AS n FROM enriched WHERE year = 2018 GROUP BY ALL
