hot_first_play AS (
  SELECT sessionId, itemInSession, song FROM listen_events
  WHERE page = 'NextSong' AND userId = '26' AND sessionId IS NOT NULL
  ORDER BY ts, sessionId, itemInSession, log_file LIMIT 1
)
