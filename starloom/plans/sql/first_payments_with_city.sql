SELECT p.payment_id, p.payment_date, p.customer_id, p.rental_id, p.amount, r.city
FROM payments p JOIN renters r ON r.customer_id = p.customer_id
ORDER BY p.payment_date ASC NULLS LAST, p.payment_id
LIMIT 10
