WITH {fact}
SELECT CAST(day(f.payment_date) AS SMALLINT) AS day, m.rating, r.city,
       CAST(sum(f.sales_amount) AS DECIMAL(18,2)) AS revenue
FROM fact f
JOIN films m ON m.film_id = f.movie_key
JOIN renters r ON r.customer_id = f.customer_key
GROUP BY 1, 2, 3
ORDER BY revenue DESC, day ASC NULLS LAST, rating ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
