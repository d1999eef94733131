SELECT CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS plays
FROM listen_events WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
