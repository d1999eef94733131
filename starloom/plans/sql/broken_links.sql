WITH {requests}
SELECT endpoint, count(*) AS requests, count(*) FILTER (response_code = 404) AS not_found,
       count(DISTINCT host) FILTER (response_code = 404) AS hosts,
       max(ts) FILTER (response_code BETWEEN 200 AND 399) AS last_found
FROM requests GROUP BY endpoint HAVING count(*) FILTER (response_code = 404) > 0
