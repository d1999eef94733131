WITH {dim_songs}, {dim_artists}, {unmatched_songs},
candidates AS (
  SELECT u.song, u.artist, u.length, u.plays, s.song_id, s.artist_id, s.duration, s.duration - u.length AS difference,
         row_number() OVER (PARTITION BY u.song, u.artist, u.length ORDER BY coalesce(abs(s.duration - u.length), 0), s.song_id) AS place
  FROM unmatched u JOIN dim_songs s ON lower(trim(s.title)) = lower(trim(u.song))
  JOIN dim_artists a ON a.artist_id = s.artist_id AND lower(trim(a.name)) = lower(trim(u.artist))
)
SELECT * EXCLUDE (place) FROM candidates WHERE place = 1
