WITH mix AS (
  SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, level, count(*) AS plays
  FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
)
SELECT hour, level, plays, plays / (SELECT sum(plays) FROM mix m WHERE m.hour = mix.hour) AS share FROM mix
