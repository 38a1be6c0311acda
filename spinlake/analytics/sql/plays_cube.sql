SELECT ['month', 'year', NULL, 'all'][grouping(year, month) + 1] AS period,
       grouping(level) = 0 AS by_level, grouping(gender) = 0 AS by_gender,
       year, month, level, gender, count(*) AS plays,
       count(DISTINCT nullif(user_id, '')) AS listeners, sum(if(length > 0, length, 0)) AS seconds
FROM plays GROUP BY ROLLUP (year, month), CUBE (level, gender) HAVING count(*) > 0
