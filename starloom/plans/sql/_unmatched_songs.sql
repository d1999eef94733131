found AS (SELECT DISTINCT s.title, s.duration, a.name FROM dim_songs s JOIN dim_artists a ON a.artist_id = s.artist_id),
unmatched AS (
  SELECT song, artist, length, count(*) AS plays,
         CASE WHEN song IS NULL OR song NOT IN (SELECT title FROM dim_songs WHERE title IS NOT NULL) THEN 'title'
              WHEN NOT EXISTS (SELECT 1 FROM found f WHERE f.title = song AND f.name = artist) THEN 'artist'
              ELSE 'duration' END AS reason
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong') p
  WHERE NOT EXISTS (SELECT 1 FROM found f WHERE f.title = p.song AND f.name = p.artist AND f.duration = p.length)
  GROUP BY song, artist, length
)
