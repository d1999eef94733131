matched AS (
  SELECT value,
         regexp_extract(value, '^(\S+) (\S+) (\S+) \[([A-Za-z0-9:/]+ [+-][0-9]{4})\] "(\S+) (\S+)\s*(\S*)" ([0-9]{3}) (\S+)',
                        ['host', 'client_id', 'user_id', 'date_time', 'method', 'endpoint', 'protocol', 'code', 'size']) AS r,
         regexp_matches(value, '^(\S+) (\S+) (\S+) \[([A-Za-z0-9:/]+ [+-][0-9]{4})\] "(\S+) (\S+)\s*(\S*)" ([0-9]{3}) (\S+)') AS ok
  FROM access_log
),
requests AS (
  SELECT r.host, r.client_id, r.user_id, r.date_time, r.method, r.endpoint, r.protocol,
         CAST(r.code AS INTEGER) AS response_code,
         CASE WHEN r.size = '-' THEN CAST(0 AS BIGINT)
              WHEN regexp_full_match(r.size, '[0-9]+') THEN TRY_CAST(r.size AS BIGINT) END AS size,
         timezone('UTC', try_strptime(r.date_time, '%d/%b/%Y:%H:%M:%S %z')) AS ts
  FROM matched WHERE ok
)
