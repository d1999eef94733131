SELECT r.city, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payments p JOIN renters r ON r.customer_id = p.customer_id
GROUP BY r.city
ORDER BY revenue DESC, r.city ASC NULLS LAST
LIMIT 10
