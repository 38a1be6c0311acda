WITH unlisted AS (
    SELECT song, artist, length, count(*) AS plays
    FROM plays ANTI JOIN tracks USING (song, artist) GROUP BY ALL
),
pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(song || title, '')), '') AS alphabet
    FROM unlisted JOIN song_feed ON artist = artist_name AND abs(duration - length) < 0.5
    WHERE song_id IS NOT NULL
),
-- levenshtein counts bytes here, so each code point of a pair is first given a one-byte stand-in.
measured AS (
    SELECT *, levenshtein(translate(song, alphabet, bytes), translate(title, alphabet, bytes))
                  AS edits
    FROM (
        SELECT *, (SELECT string_agg(chr(i::INT), '') FROM range(1, 128) r(i)) AS bytes FROM pairs
    )
)
SELECT DISTINCT ON (song, artist, length)
       song, artist, length, song_id, title, edits::INT AS edits, plays
FROM measured WHERE edits <= 2 ORDER BY edits, song_id, title
