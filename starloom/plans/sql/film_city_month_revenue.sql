WITH {payment_film}
SELECT f.title, r.city, CAST(month(pf.payment_date) AS INTEGER) AS month,
       CAST(sum(pf.amount) AS DECIMAL(18,2)) AS revenue
FROM payment_film pf
JOIN films f ON f.film_id = pf.film_id
JOIN renters r ON r.customer_id = pf.customer_id
GROUP BY 1, 2, 3
ORDER BY month ASC NULLS LAST, revenue DESC, title ASC NULLS LAST, city ASC NULLS LAST
LIMIT 100
