WITH {fact},
sold AS (SELECT *, CAST(date_trunc('month', payment_date) AS DATE) AS month_start FROM fact WHERE payment_date IS NOT NULL),
customers AS (SELECT month_start, count(*) AS n FROM (SELECT min(month_start) AS month_start FROM sold GROUP BY customer_key) c GROUP BY month_start),
movies AS (SELECT month_start, count(*) AS n FROM (SELECT min(month_start) AS month_start FROM sold GROUP BY movie_key) m GROUP BY month_start)
SELECT s.month_start, count(*) AS sales, CAST(sum(s.sales_amount) AS DECIMAL(18,2)) AS sales_amount,
       coalesce(any_value(c.n), 0) AS new_customers, coalesce(any_value(m.n), 0) AS new_films
FROM sold s LEFT JOIN customers c USING (month_start) LEFT JOIN movies m USING (month_start)
GROUP BY s.month_start
