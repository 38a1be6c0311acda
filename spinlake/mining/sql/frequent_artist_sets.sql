WITH RECURSIVE occurrences AS (
    SELECT [artist] AS artists, user_id, session_id FROM session_artists
    QUALIFY count(*) OVER (PARTITION BY artist) >= 20
    UNION ALL
    SELECT list_append(o.artists, s.artist), user_id, session_id
    FROM occurrences o JOIN session_artists s USING (user_id, session_id)
    WHERE s.artist > o.artists[-1]
    QUALIFY count(*) OVER (PARTITION BY o.artists, s.artist) >= 20
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS sessions
FROM occurrences WHERE len(artists) > 1 GROUP BY ALL
