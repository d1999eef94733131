WITH {requests}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS requests,
       count(CASE WHEN response_code >= 500 THEN 1 END) AS errors, CAST(sum(size) AS BIGINT) AS bytes
FROM requests WHERE ts IS NOT NULL GROUP BY 1
