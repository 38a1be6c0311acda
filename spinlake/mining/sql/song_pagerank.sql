WITH RECURSIVE steps AS (
    SELECT song_id AS source,
           lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, song_id) AS target
    FROM (SELECT DISTINCT user_id, session_id, ts, song_id FROM identified_plays)
    WHERE COLUMNS(*) IS NOT NULL
),
edges AS (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM steps WHERE source <> target GROUP BY source, target
),
nodes AS (
    SELECT song_id, count(*) OVER () AS n
    FROM (SELECT source AS song_id FROM edges UNION SELECT target FROM edges)
),
scores AS (
    SELECT 0 AS step, song_id, 1 / n AS score FROM nodes
    UNION ALL (
        WITH passed AS (
            SELECT step, target, sum(score * coalesce(share, 1)) AS amount
            FROM scores LEFT JOIN edges ON source = song_id WHERE step < 20 GROUP BY ALL
        )
        SELECT (SELECT max(step) + 1 FROM passed) AS next_step, song_id,
               0.15 / n + 0.85 * coalesce(amount, 0)
                   + 0.85 * coalesce((SELECT amount FROM passed WHERE target IS NULL), 0) / n
        FROM nodes LEFT JOIN passed ON target = song_id WHERE EXISTS (FROM passed)
    )
)
SELECT song_id, score FROM scores WHERE step = 20
