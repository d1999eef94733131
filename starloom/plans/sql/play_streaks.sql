WITH days AS (
  SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
),
runs AS (
  SELECT userId, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INTEGER) AS run, day FROM days
),
lengths AS (
  SELECT userId, count(*) AS days, min(day) AS first_day FROM runs GROUP BY userId, run
)
SELECT userId, days AS longest_streak_days, first_day AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY days DESC, first_day ASC) AS rn FROM lengths)
WHERE rn = 1
