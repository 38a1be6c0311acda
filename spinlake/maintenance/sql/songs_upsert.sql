WITH held AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM songs ORDER BY title, artist_id, year, duration
),
incoming AS (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM song_feed_delta WHERE song_id IS NOT NULL
    ORDER BY file_date DESC, title, artist_id, year, duration
),
changed AS (FROM incoming EXCEPT FROM held)
SELECT *, if(song_id IN (SELECT song_id FROM held), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'kept' FROM held ANTI JOIN changed USING (song_id)
