SELECT c.inventory_id,
       (SELECT min(r.customer_id) FROM rentals r WHERE r.inventory_id = c.inventory_id AND r.return_date IS NULL) AS customer_id
FROM film_copies c
