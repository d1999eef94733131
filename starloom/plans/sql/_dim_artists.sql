dim_artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         CASE WHEN isnan(artist_latitude) THEN NULL ELSE artist_latitude END AS latitude,
         CASE WHEN isnan(artist_longitude) THEN NULL ELSE artist_longitude END AS longitude
  FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_id ASC NULLS FIRST, title ASC NULLS FIRST,
                                 year ASC NULLS FIRST, duration ASC NULLS FIRST, artist_name ASC NULLS FIRST,
                                 artist_location ASC NULLS FIRST, artist_latitude ASC NULLS FIRST,
                                 artist_longitude ASC NULLS FIRST) AS rn
    FROM song_catalog WHERE artist_id IS NOT NULL)
  WHERE rn = 1
)
