WITH {requests}
SELECT host, endpoint, size FROM requests WHERE size IS NOT NULL
ORDER BY size DESC, host, endpoint, date_time LIMIT 10
