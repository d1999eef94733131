songplays_staged AS (
  SELECT DISTINCT make_timestamp(e.ts * 1000) AS start_time, TRY_CAST(e.userId AS BIGINT) AS user_id, e.level,
         c.song_id, c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
  FROM listen_events e JOIN song_catalog c ON c.title = e.song AND c.artist_name = e.artist
  WHERE e.page = 'NextSong'
)
