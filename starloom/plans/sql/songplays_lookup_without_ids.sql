WITH {dim_songs}, {dim_artists}, {lookup_plays}
SELECT * FROM lookup_plays
