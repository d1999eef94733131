SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time, e.userId AS user_id, e.level,
       c.song_id, c.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent, c.year,
       CAST(month(make_timestamp((e.ts // 1000) * 1000000)) AS INTEGER) AS month
FROM listen_events e JOIN song_catalog c ON c.title = e.song
