SELECT film_id, store_id, inventory_id FROM film_copies c
WHERE NOT EXISTS (SELECT 1 FROM rentals r WHERE r.inventory_id = c.inventory_id AND r.return_date IS NULL)
