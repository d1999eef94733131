WITH rows AS (
  SELECT DISTINCT userId, ts, sessionId, itemInSession, level FROM listen_events
  WHERE userId IS NOT NULL AND userId <> '' AND level IS NOT NULL
),
ordered AS (
  SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId ASC NULLS LAST, itemInSession ASC NULLS FIRST,
                                                          level ASC NULLS FIRST) AS prev
  FROM rows
)
SELECT userId, make_timestamp(ts * 1000) AS changed_at, prev AS from_level, level AS to_level
FROM ordered WHERE prev IS NOT NULL AND prev <> level
