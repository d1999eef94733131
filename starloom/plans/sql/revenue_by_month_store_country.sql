WITH {fact}
SELECT CAST(month(f.payment_date) AS SMALLINT) AS month, s.country,
       CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN stores s ON s.store_id = f.store_key
GROUP BY 1, 2
