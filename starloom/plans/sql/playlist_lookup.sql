WITH {user_session_playlist}
SELECT itemInSession, artist, song, firstName, lastName FROM user_session_playlist
WHERE userId = '26'
  AND sessionId = (SELECT min(sessionId) FROM listen_events WHERE page = 'NextSong' AND userId = '26')
ORDER BY itemInSession
