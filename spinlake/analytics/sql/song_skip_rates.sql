WITH timed AS (SELECT DISTINCT user_id, session_id, ts, song, artist, length FROM plays)
SELECT p.song, p.artist, count(*) AS judged,
       count(*) FILTER (later.ts - p.ts < p.length * 500) AS skipped, skipped / judged AS skip_rate
FROM timed p
ASOF JOIN timed later ON p.user_id = later.user_id AND p.session_id = later.session_id
                     AND p.ts < later.ts
WHERE p.song IS NOT NULL AND p.artist IS NOT NULL AND p.length > 0
GROUP BY p.song, p.artist
