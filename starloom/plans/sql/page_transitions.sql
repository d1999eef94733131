WITH steps AS (
  SELECT page, lead(page) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession, page) AS next_page
  FROM (SELECT DISTINCT * FROM listen_events WHERE sessionId IS NOT NULL)
)
SELECT page, next_page, count(*) AS transitions, count(*) / (SELECT count(*) FROM steps s WHERE s.page = steps.page) AS share
FROM steps GROUP BY page, next_page
