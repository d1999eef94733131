WITH {payment_film}
SELECT pf.payment_id, f.title, pf.amount, pf.customer_id, r.city, CAST(month(pf.payment_date) AS INTEGER) AS month
FROM payment_film pf
JOIN films f ON f.film_id = pf.film_id
JOIN renters r ON r.customer_id = pf.customer_id
ORDER BY pf.payment_date ASC NULLS LAST, pf.payment_id
LIMIT 10
