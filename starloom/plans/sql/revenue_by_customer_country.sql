WITH {fact}
SELECT r.country, CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN renters r ON r.customer_id = f.customer_key
GROUP BY r.country
