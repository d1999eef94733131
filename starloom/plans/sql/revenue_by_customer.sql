WITH {fact},
spent AS (SELECT customer_key, count(*) AS payments, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM fact GROUP BY 1)
SELECT s.customer_key, c.first_name, c.last_name, s.payments, s.revenue
FROM spent s JOIN renters c ON c.customer_id = s.customer_key
