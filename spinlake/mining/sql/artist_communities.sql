WITH RECURSIVE neighbours AS (
    SELECT artist, other_artist FROM artist_pairs WHERE shared_sessions >= 3 AND jaccard >= 0.1
),
voters AS (FROM neighbours UNION SELECT artist, artist FROM neighbours),
labelled AS (
    SELECT DISTINCT 0 AS step, artist, artist AS community FROM voters
    UNION ALL
    SELECT step + 1, v.artist, community
    FROM labelled l JOIN voters v ON v.other_artist = l.artist WHERE step < 10
    GROUP BY step, v.artist, community
    QUALIFY row_number() OVER (PARTITION BY v.artist ORDER BY count(*) DESC, community) = 1
)
SELECT artist, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labelled WHERE step = 10
