WITH counted AS (
    SELECT min(year) FILTER (year > 0) // 10 * 10 AS decade,
           (SELECT count(*) FROM identified_plays p WHERE p.song_id = s.song_id) AS n
    FROM songs s GROUP BY s.song_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY n DESC)
              <= ceil(count(*) OVER (PARTITION BY decade) / 10) AS is_top
    FROM counted
)
SELECT decade, count(*) AS songs, count(*) FILTER (n = 0) AS unplayed_songs,
       sum(n)::BIGINT AS plays, sum(n) FILTER (is_top) / nullif(sum(n), 0) AS top_tenth_share
FROM ranked GROUP BY ALL
