WITH {session_item_song}
SELECT * FROM session_item_song
