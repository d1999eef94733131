WITH {requests}
SELECT endpoint, count(*) AS requests FROM requests GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
