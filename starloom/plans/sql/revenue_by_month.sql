WITH {fact}
SELECT CAST(month(payment_date) AS SMALLINT) AS month, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact GROUP BY 1
