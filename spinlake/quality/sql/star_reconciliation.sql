WITH matched AS (
    SELECT * FROM plays LEFT JOIN (
        SELECT song, artist, length, count(*) AS matches, count(*) - count(song_id) AS null_ids
        FROM tracks GROUP BY ALL
    ) USING (song, artist, length)
)
SELECT year, month, count(*) AS plays, count(*) - count(matches) AS unmatched,
       count(*) FILTER (matches > 1) AS multi_matched,
       count(*) - count(nullif(user_id, '')) AS anonymous,
       sum(coalesce(matches, 1))::BIGINT AS fact_rows,
       sum(coalesce(null_ids, 0))::BIGINT AS null_id_matches,
       count(matches) / count(*) AS match_rate
FROM matched GROUP BY ALL
