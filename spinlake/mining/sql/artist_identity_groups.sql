WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(artist_name, '') AS name FROM artists WHERE artist_id <> ''
),
reached AS (
    SELECT artist_id, artist_id AS other_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reached r JOIN credits a ON a.artist_id = r.other_id JOIN credits b ON b.name = a.name
),
grouped AS (SELECT artist_id, min(other_id) AS group_id FROM reached GROUP BY ALL)
SELECT DISTINCT artist_id, group_id,
       count(DISTINCT artist_id) OVER (PARTITION BY group_id) AS group_ids,
       count(DISTINCT name) OVER (PARTITION BY group_id) AS group_names
FROM grouped JOIN credits USING (artist_id)
