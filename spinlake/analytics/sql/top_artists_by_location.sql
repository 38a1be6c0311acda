SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY n DESC, artist))::INT AS position,
       artist, n AS plays, n / sum(n) OVER (PARTITION BY location) AS local_share,
       local_share / (sum(n) OVER (PARTITION BY artist) / sum(n) OVER ()) AS lift
FROM (SELECT location, artist, count(*) AS n FROM plays GROUP BY ALL)
WHERE location IS NOT NULL AND artist IS NOT NULL
QUALIFY position <= 5
