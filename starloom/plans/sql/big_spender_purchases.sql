WITH {fact},
totals AS (SELECT customer_key, sum(sales_amount) AS total FROM fact GROUP BY 1 HAVING sum(sales_amount) > 30)
SELECT r.customer_id, r.first_name, r.last_name, m.title, f.store_key AS store_id, s.district AS store_district, f.sales_amount, t.total
FROM fact f JOIN totals t USING (customer_key) JOIN renters r ON r.customer_id = f.customer_key
JOIN films m ON m.film_id = f.movie_key JOIN stores s ON s.store_id = f.store_key
