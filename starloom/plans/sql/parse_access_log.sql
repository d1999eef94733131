WITH {requests}
SELECT * FROM requests
