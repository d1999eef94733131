WITH {payment_film}
SELECT f.film_id, f.title, CAST(sum(pf.amount) AS DECIMAL(18,2)) AS revenue
FROM payment_film pf JOIN films f ON f.film_id = pf.film_id
GROUP BY f.film_id, f.title
ORDER BY revenue DESC, f.film_id
LIMIT 10
