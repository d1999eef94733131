WITH weeks AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM listen_events WHERE page = 'NextSong' AND userId <> ''
),
firsts AS (SELECT userId, min(week) AS first_week FROM weeks GROUP BY userId)
SELECT first_week, CAST(date_diff('day', first_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners
FROM weeks JOIN firsts USING (userId) GROUP BY 1, 2
