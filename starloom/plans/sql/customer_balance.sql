WITH fees AS (
  SELECT r.customer_id,
         sum(f.rental_rate + CASE WHEN r.return_date IS NULL THEN 0
             ELSE greatest(CAST(trunc((epoch(r.return_date) - epoch(r.rental_date)) / 86400) AS BIGINT)
                           - f.rental_duration, 0) END) AS fees
  FROM rentals r
  JOIN film_copies c ON c.inventory_id = r.inventory_id
  JOIN films f ON f.film_id = c.film_id
  WHERE r.rental_date <= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY r.customer_id
),
paid AS (
  SELECT customer_id, sum(amount) AS paid FROM payments
  WHERE payment_date <= TIMESTAMP '2020-01-01 00:00:00' GROUP BY customer_id
)
SELECT c.customer_id, CAST(coalesce(fees.fees, 0) - coalesce(paid.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renters c
LEFT JOIN fees ON fees.customer_id = c.customer_id
LEFT JOIN paid ON paid.customer_id = c.customer_id
