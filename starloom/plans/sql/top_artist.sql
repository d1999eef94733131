WITH {top_artist}
SELECT * FROM top_artist
