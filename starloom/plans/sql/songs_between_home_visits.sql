WITH phased AS (
  SELECT userId, page,
         sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (PARTITION BY userId ORDER BY ts DESC
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
  FROM listen_events WHERE userId IS NOT NULL AND userId <> ''
),
counts AS (SELECT userId, phase, count(*) AS songs FROM phased WHERE page = 'NextSong' GROUP BY userId, phase)
SELECT avg(songs) AS avg_songs, CAST(round(avg(songs)) AS BIGINT) AS avg_songs_rounded FROM counts
