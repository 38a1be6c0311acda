WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, year, artist) AS artist_plays,
           count(*) OVER (PARTITION BY user_id, year, song, artist) AS song_plays,
           min(year) OVER (PARTITION BY user_id, artist) AS first_year,
           song IS NOT NULL AND artist IS NOT NULL AS named
    FROM listener_plays
)
SELECT user_id, year, count(*) AS plays, sum(if(length > 0, length, 0)) / 60 AS minutes,
       count(DISTINCT play_date) AS active_days, count(DISTINCT artist) AS artists,
       count(DISTINCT artist) FILTER (year = first_year) AS new_artists,
       first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist,
       first(song ORDER BY song_plays DESC, song, artist) FILTER (named) AS top_song,
       first(artist ORDER BY song_plays DESC, song, artist) FILTER (named) AS top_song_artist
FROM counted GROUP BY ALL
