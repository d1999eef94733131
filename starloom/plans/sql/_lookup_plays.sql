matches AS (
  SELECT s.title, s.duration, a.name, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM dim_songs s JOIN dim_artists a ON a.artist_id = s.artist_id
  GROUP BY s.title, s.duration, a.name
),
lookup_plays AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
         m.song_id, m.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM (SELECT DISTINCT * FROM listen_events WHERE page = 'NextSong') p
  LEFT JOIN matches m ON m.title = p.song AND m.duration = p.length AND m.name = p.artist
)
