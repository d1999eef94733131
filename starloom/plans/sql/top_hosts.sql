WITH {requests}
SELECT host, count(*) AS requests FROM requests GROUP BY host ORDER BY requests DESC, host LIMIT 10
