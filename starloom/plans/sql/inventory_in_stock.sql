SELECT c.inventory_id,
       NOT EXISTS (SELECT 1 FROM rentals r WHERE r.inventory_id = c.inventory_id AND r.return_date IS NULL) AS in_stock
FROM film_copies c
