SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM payments GROUP BY 1, 2
