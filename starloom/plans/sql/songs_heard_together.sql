WITH heard AS (
  SELECT DISTINCT userId, sessionId, artist, song FROM listen_events
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND sessionId IS NOT NULL
),
pairs AS (
  SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
  FROM heard a JOIN heard b ON a.userId = b.userId AND a.sessionId = b.sessionId AND (a.artist <> b.artist OR a.song <> b.song)
  GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY sessions DESC, other_artist, other_song) AS rank FROM pairs
)
SELECT artist, song, rank, other_artist, other_song, sessions FROM ranked WHERE rank <= 10
