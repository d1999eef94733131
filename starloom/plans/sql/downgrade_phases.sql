WITH v AS (
  SELECT userId, ts, page, CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS downgraded
  FROM listen_events WHERE userId IS NOT NULL AND userId <> '' AND sessionId IS NOT NULL
)
SELECT userId, ts, page, downgraded,
       CAST(sum(downgraded) OVER (PARTITION BY userId ORDER BY ts DESC
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM v
