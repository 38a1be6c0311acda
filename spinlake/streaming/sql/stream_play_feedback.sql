SELECT DISTINCT ON (r.user_id, r.session_id, r.ts, r.page)
       r.user_id, r.session_id, r.start_time AS reacted_at, r.page AS reaction,
       p.start_time AS played_at, p.song, p.artist
FROM on_time_events r LEFT JOIN on_time_events p
  ON p.user_id = r.user_id AND p.session_id = r.session_id AND r.ts - p.ts BETWEEN 0 AND 600000
 AND p.page = 'NextSong' AND p.song IS NOT NULL AND p.artist IS NOT NULL
WHERE r.page IN ('Like', 'Dislike') AND r.user_id IS NOT NULL AND r.session_id IS NOT NULL
ORDER BY p.ts DESC, p.song, p.artist
