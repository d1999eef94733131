WITH {session_item_song}, {hot_first_play}
SELECT s.artist, s.song, s.length FROM session_item_song s JOIN hot_first_play h
  ON h.sessionId = s.sessionId AND h.itemInSession = s.itemInSession
