SELECT artist,
       (row_number() OVER (PARTITION BY artist ORDER BY jaccard DESC, other_artist))::INT
           AS position,
       other_artist, shared_sessions, jaccard
FROM artist_pairs WHERE shared_sessions >= 3 QUALIFY position <= 10
