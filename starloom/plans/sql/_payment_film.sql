payment_film AS (
  SELECT p.*, c.film_id, c.store_id
  FROM payments p
  JOIN rentals r ON r.rental_id = p.rental_id
  JOIN film_copies c ON c.inventory_id = r.inventory_id
)
