WITH {top_artist}
SELECT artist, count(song) AS songs, min(song) AS min_song, max(song) AS max_song
FROM listen_events WHERE artist = (SELECT artist FROM top_artist) GROUP BY artist
