SELECT count(length) AS n, avg(length) AS mean, stddev_samp(length) AS stddev, min(length) AS min, max(length) AS max
FROM listen_events WHERE length IS NOT NULL
