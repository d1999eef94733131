SELECT page, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour, count(*) AS events FROM listen_events GROUP BY 1, 2
