SELECT film_id, title, (SELECT count(*) FROM film_copies c WHERE c.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM film_cast c WHERE c.film_id = f.film_id) AS cast_entries
FROM films f
WHERE film_id NOT IN (SELECT film_id FROM film_copies JOIN rentals USING (inventory_id) WHERE film_id IS NOT NULL)
