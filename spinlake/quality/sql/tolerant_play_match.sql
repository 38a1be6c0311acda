WITH played AS (
    SELECT song, artist, length, count(*) AS plays FROM plays
    WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL GROUP BY ALL
)
SELECT song, artist, length, plays,
       first(song_id ORDER BY abs(duration - length), song_id) AS song_id,
       count(DISTINCT song_id) AS candidates
FROM played LEFT JOIN song_feed
  ON trim(regexp_replace(lower(nfc_normalize(song)), ' +', ' ', 'g'), ' ')
   = trim(regexp_replace(lower(nfc_normalize(title)), ' +', ' ', 'g'), ' ')
 AND trim(regexp_replace(lower(nfc_normalize(artist)), ' +', ' ', 'g'), ' ')
   = trim(regexp_replace(lower(nfc_normalize(artist_name)), ' +', ' ', 'g'), ' ')
 AND abs(duration - length) < 0.5 AND song_id IS NOT NULL
GROUP BY song, artist, length, plays
