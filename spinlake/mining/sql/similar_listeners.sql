WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, artist FROM plays WHERE user_id <> '' AND artist IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM heard a JOIN heard b ON a.artist = b.artist AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.4
