WITH {fact}
SELECT CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM fact
