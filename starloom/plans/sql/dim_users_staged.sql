SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
