WITH asked AS (SELECT DISTINCT userId FROM listen_events WHERE page = 'Cancellation Confirmation' AND userId <> ''),
played AS (
  SELECT userId, count(*) AS plays FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong') p GROUP BY userId
)
SELECT e.userId, count(*) AS events, coalesce(any_value(p.plays), 0) AS plays
FROM listen_events e JOIN asked USING (userId) LEFT JOIN played p ON p.userId = e.userId
GROUP BY e.userId
