WITH {requests}
SELECT value, count(*) AS lines FROM matched WHERE NOT ok GROUP BY value
