SELECT s.staff_id, s.first_name || ' ' || s.last_name AS name, s.store_id,
       CAST(coalesce((SELECT sum(p.amount) FROM payments p WHERE p.staff_id = s.staff_id), 0) AS DECIMAL(18,2)) AS revenue
FROM staff s ORDER BY revenue DESC, s.staff_id
