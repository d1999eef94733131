SELECT gender, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users
FROM listen_events WHERE gender IS NOT NULL GROUP BY gender
