WITH {fact}
SELECT f.sales_key, c.first_name, c.last_name, m.title, s.city AS store_city, f.sales_amount
FROM fact f
JOIN renters c ON c.customer_id = f.customer_key
JOIN films m ON m.film_id = f.movie_key
JOIN stores s ON s.store_id = f.store_key
WHERE f.sales_amount > 9
