WITH {song_listeners}, {hot_first_play}
SELECT userId, firstName, lastName FROM song_listeners WHERE song = (SELECT song FROM hot_first_play)
ORDER BY userId
