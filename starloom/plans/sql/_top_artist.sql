top_artist AS (
  SELECT artist, count(*) AS plays FROM listen_events WHERE artist IS NOT NULL
  GROUP BY artist ORDER BY plays DESC, artist LIMIT 1
)
