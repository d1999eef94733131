WITH {dim_artists}
SELECT * FROM dim_artists
