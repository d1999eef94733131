WITH {song_listeners}
SELECT * FROM song_listeners
