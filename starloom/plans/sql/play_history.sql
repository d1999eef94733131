WITH {dim_songs}, {dim_artists}, {dim_users}, {lookup_plays}
SELECT p.start_time, u.first_name, u.last_name, s.title, a.name
FROM lookup_plays p
JOIN dim_users u ON u.user_id = p.user_id
JOIN dim_songs s ON s.song_id = p.song_id
JOIN dim_artists a ON a.artist_id = p.artist_id
ORDER BY p.start_time ASC NULLS LAST, u.first_name ASC NULLS LAST, u.last_name ASC NULLS LAST,
         s.title ASC NULLS LAST, a.name ASC NULLS LAST
LIMIT 1000
