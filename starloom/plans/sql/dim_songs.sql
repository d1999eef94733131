WITH {dim_songs}
SELECT * FROM dim_songs
