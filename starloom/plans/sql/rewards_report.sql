WITH totals AS (
  SELECT customer_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS total
  FROM payments
  WHERE payment_date >= TIMESTAMP '2019-10-01 00:00:00' AND payment_date < TIMESTAMP '2019-11-01 00:00:00'
  GROUP BY customer_id
  HAVING count(*) > 3 AND sum(amount) > 10
)
SELECT c.customer_id, c.first_name, c.last_name, c.email, t.payments, t.total
FROM renters c JOIN totals t ON t.customer_id = c.customer_id
