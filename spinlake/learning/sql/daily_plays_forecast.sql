WITH series AS (
    SELECT level, x, DATE '2018-01-01' + x::INT AS forecast_date,
           (SELECT count(*) FROM plays p
            WHERE p.level = d.level AND play_date = DATE '2018-01-01' + x::INT) AS actual
    FROM (SELECT unnest(['free', 'paid']) AS level, x FROM range(379) r(x)) d
),
weekdays AS (
    SELECT level, x % 7 AS weekday, avg(x) AS mean_x, avg(actual) AS mean_y,
           sum(regr_sxy(actual, x)) OVER (PARTITION BY level)
               / sum(regr_sxx(actual, x)) OVER (PARTITION BY level) AS slope
    FROM series WHERE x < 365 GROUP BY level, weekday
)
SELECT level, forecast_date, mean_y + slope * (x - mean_x) AS forecast, actual
FROM series JOIN weekdays USING (level) WHERE x >= 365 AND x % 7 = weekday
