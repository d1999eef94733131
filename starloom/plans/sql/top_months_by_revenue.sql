SELECT CAST(month(payment_date) AS INTEGER) AS month, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM payments WHERE payment_date IS NOT NULL
GROUP BY 1
ORDER BY revenue DESC, month
LIMIT 10
