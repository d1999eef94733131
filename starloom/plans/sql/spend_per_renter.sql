WITH {fact}
SELECT customer_key AS customer_id, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total FROM fact GROUP BY 1
