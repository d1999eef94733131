WITH {payment_film},
per_store AS (SELECT store_id, CAST(sum(amount) AS DECIMAL(18,2)) AS total_sales FROM payment_film GROUP BY store_id)
SELECT s.store_id, s.city || ',' || s.country AS store, m.first_name || ' ' || m.last_name AS manager, ps.total_sales
FROM per_store ps JOIN stores s ON s.store_id = ps.store_id
LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
