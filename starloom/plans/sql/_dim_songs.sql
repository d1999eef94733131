dim_songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST, artist_id ASC NULLS LAST,
                                 year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM song_catalog WHERE song_id IS NOT NULL)
  WHERE rn = 1
)
