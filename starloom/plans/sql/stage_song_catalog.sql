SELECT song_id, num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       title, duration, year
FROM song_catalog
