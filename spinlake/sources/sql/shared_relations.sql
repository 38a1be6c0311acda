-- Relations that several statements build on.
WITH
deliveries AS (
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, page,
           ts, song, artist, length, sessionId AS session_id, location, userAgent AS user_agent,
           epoch_ms(ts) AS start_time, start_time::DATE AS play_date,
           year(start_time)::INT AS year, month(start_time)::INT AS month, file_date, is_new
    FROM (SELECT *, false AS is_new FROM event_log UNION ALL SELECT *, true FROM event_log_delta)
),
app_events AS (SELECT * EXCLUDE (is_new) FROM deliveries WHERE NOT is_new),
on_time_events AS (SELECT * FROM app_events WHERE file_date - play_date BETWEEN 0 AND 2),
plays AS (SELECT * EXCLUDE (file_date) FROM app_events WHERE page = 'NextSong'),
new_plays AS (
    SELECT * EXCLUDE (file_date, is_new) FROM deliveries WHERE is_new AND page = 'NextSong'
),
listener_plays AS (SELECT * FROM plays WHERE user_id <> '' AND ts IS NOT NULL),
session_artists AS (
    SELECT DISTINCT user_id, session_id, artist FROM plays
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL
),
artist_pairs AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY artist) AS sessions FROM session_artists)
    SELECT a.artist, b.artist AS other_artist, count(*) AS shared_sessions,
           count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM sized a JOIN sized b USING (user_id, session_id)
    WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.sessions, b.sessions
),

-- The star schema, from the parsed feeds.
tracks AS (
    SELECT title AS song, artist_name AS artist, duration AS length, song_id, artist_id
    FROM song_feed
),
songs AS (
    SELECT song_id, duration, artist_id, year, title FROM song_feed WHERE song_id IS NOT NULL
),
artists AS (
    SELECT artist_id, artist_latitude, artist_longitude, artist_location, artist_name, year,
           num_songs
    FROM song_feed WHERE artist_id IS NOT NULL
),
artist_names AS (SELECT artist_id, min(artist_name) AS artist_name FROM artists GROUP BY ALL),
users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM plays WHERE user_id IS NOT NULL
),
instants AS (
    SELECT DISTINCT ts, start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
           week(start_time)::INT AS week, month, year, (dayofweek(start_time) + 1)::INT AS weekday
    FROM plays
),
songplays AS (
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, year,
           month
    FROM plays LEFT JOIN tracks USING (song, artist, length)
),
enriched AS (
    SELECT p.*, s.title, s.duration, s.year AS song_year, a.artist_name
    FROM songplays p
    LEFT JOIN songs s ON s.song_id = p.song_id
    LEFT JOIN artist_names a ON a.artist_id = p.artist_id
),
identified_plays AS (
    SELECT * FROM plays LEFT JOIN (
        SELECT song, artist, length, min(song_id) AS song_id,
               min(nullif(artist_id, '')) AS artist_id
        FROM tracks GROUP BY ALL
    ) USING (song, artist, length)
),
latest_profiles AS (
    SELECT user_id, first_name, last_name, gender, level, ts AS last_ts, is_new
    FROM deliveries WHERE page = 'NextSong' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_new, user_id
        ORDER BY ts DESC NULLS LAST, level, first_name, last_name, gender
    ) = 1
),

-- The raw files, and the lake built from them.
raw_lines AS (
    SELECT *, regexp_full_match(raw_line, '\s*') AS is_blank,
           if(json_type(try_cast(raw_line AS JSON)) = 'OBJECT', raw_line, NULL)::JSON AS record
    FROM (
        SELECT 'song' AS feed, *,
               regexp_full_match(file_path, 'song_data(/[^/]*){4}\.json') AS is_taken
        FROM song_lines
        UNION ALL
        SELECT 'log', *, regexp_full_match(file_path, 'log-data(/[^/]*){3}\.json') FROM log_lines
    )
),
raw_songs AS (
    SELECT record ->> 'song_id' AS song_id,
           record ->> 'title' AS title,
           record ->> 'artist_id' AS artist_id,
           record ->> 'artist_name' AS artist_name,
           try_cast((record -> 'duration')::VARCHAR AS DOUBLE) AS duration,
           try_cast(regexp_extract(record -> 'year', '^-?[0-9]+$') AS BIGINT) AS year,
           try_cast(regexp_extract(record -> 'num_songs', '^-?[0-9]+$') AS BIGINT) AS num_songs,
           record ->> 'artist_location' AS artist_location,
           try_cast((record -> 'artist_latitude')::VARCHAR AS DOUBLE) AS artist_latitude,
           try_cast((record -> 'artist_longitude')::VARCHAR AS DOUBLE) AS artist_longitude
    FROM raw_lines WHERE feed = 'song' AND is_taken AND NOT is_blank
),
raw_events AS (
    SELECT record ->> 'userId' AS user_id,
           record ->> 'firstName' AS first_name,
           record ->> 'lastName' AS last_name,
           record ->> 'gender' AS gender,
           record ->> 'level' AS level,
           record ->> 'page' AS page,
           try_cast(regexp_extract(record -> 'ts', '^-?[0-9]+$') AS BIGINT) AS ts,
           record ->> 'song' AS song,
           record ->> 'artist' AS artist,
           try_cast((record -> 'length')::VARCHAR AS DOUBLE) AS length,
           try_cast(regexp_extract(record -> 'sessionId', '^-?[0-9]+$') AS BIGINT) AS session_id,
           record ->> 'location' AS location,
           record ->> 'userAgent' AS user_agent,
           file_path, record IS NOT NULL AS is_readable
    FROM raw_lines WHERE feed = 'log' AND is_taken AND NOT is_blank
),
raw_plays AS (
    SELECT *, epoch_ms(ts) AS start_time, year(start_time) AS year, month(start_time)::INT AS month
    FROM raw_events WHERE page = 'NextSong'
),
lake AS (
    SELECT 'songs' AS table_name, song_id, title, duration, nullif(artist_id, '') AS artist_id, year
    FROM raw_songs WHERE song_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'artists' AS table_name, * EXCLUDE (song_id, title, duration)
    FROM raw_songs WHERE artist_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT 'users' AS table_name, user_id, first_name, last_name, gender, level
    FROM raw_plays WHERE user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT 'time' AS table_name, ts, start_time, hour(start_time)::INT AS hour,
           day(start_time)::INT AS day, week(start_time)::INT AS week, month, year,
           (dayofweek(start_time) + 1)::INT AS weekday
    FROM raw_plays
    UNION ALL BY NAME
    SELECT 'songplays' AS table_name, start_time, user_id, level, song_id, artist_id, session_id,
           location, user_agent, p.year, month
    FROM raw_plays p
    LEFT JOIN raw_songs ON song = title AND artist = artist_name AND length = duration
)
