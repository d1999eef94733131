WITH {fact},
cells AS (
  SELECT CAST(month(f.payment_date) AS VARCHAR) AS month, s.country, f.sales_amount
  FROM fact f JOIN stores s ON s.store_id = f.store_key
)
SELECT month, country, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS revenue FROM cells GROUP BY month, country
UNION ALL
SELECT month, NULL, CAST(sum(sales_amount) AS DECIMAL(18,2)) FROM cells GROUP BY month
UNION ALL
SELECT NULL, country, CAST(sum(sales_amount) AS DECIMAL(18,2)) FROM cells GROUP BY country
UNION ALL
SELECT NULL, NULL, CAST(sum(sales_amount) AS DECIMAL(18,2)) FROM cells
