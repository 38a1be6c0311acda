WITH flagged AS (
    SELECT *, EXISTS (FROM song_feed WHERE artist_name = artist) AS known FROM plays
)
SELECT level, count(*) AS plays, count(*) FILTER (known) AS known_artist_plays,
       count(DISTINCT artist) FILTER (NOT known) AS unknown_artists
FROM flagged GROUP BY ALL
