WITH {dim_songs}, {dim_artists}, {unmatched_songs}
SELECT * FROM unmatched
