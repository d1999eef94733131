WITH rows AS (
  SELECT userId, sessionId, ts, page FROM listen_events
  WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
),
first AS (
  SELECT userId, sessionId, min(ts) AS start, min(CASE WHEN page = 'Home' THEN ts END) AS home_ts
  FROM rows GROUP BY userId, sessionId
),
played AS (
  SELECT r.userId, r.sessionId, min(r.ts) AS play_ts
  FROM rows r JOIN first f ON f.userId = r.userId AND f.sessionId = r.sessionId
  WHERE r.page = 'NextSong' AND f.home_ts IS NOT NULL AND r.ts >= f.home_ts
  GROUP BY r.userId, r.sessionId
),
liked AS (
  SELECT DISTINCT r.userId, r.sessionId
  FROM rows r JOIN played p ON p.userId = r.userId AND p.sessionId = r.sessionId
  WHERE r.page = 'Thumbs Up' AND r.ts >= p.play_ts
)
SELECT CAST(make_timestamp(f.start * 1000) AS DATE) AS day, count(*) AS sessions,
       CAST(sum(CASE WHEN f.home_ts IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS home,
       CAST(sum(CASE WHEN p.play_ts IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS home_then_play,
       CAST(sum(CASE WHEN l.userId IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS home_then_play_then_thumbs_up
FROM first f
LEFT JOIN played p ON p.userId = f.userId AND p.sessionId = f.sessionId
LEFT JOIN liked l ON l.userId = f.userId AND l.sessionId = f.sessionId
GROUP BY 1
