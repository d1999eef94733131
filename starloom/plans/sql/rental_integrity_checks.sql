SELECT 'films_key' AS rule, count(*) AS violations FROM films t
WHERE t.film_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT film_id FROM films GROUP BY film_id HAVING count(*) > 1) d WHERE d.film_id = t.film_id)
UNION ALL
SELECT 'actors_key' AS rule, count(*) AS violations FROM actors t
WHERE t.actor_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT actor_id FROM actors GROUP BY actor_id HAVING count(*) > 1) d WHERE d.actor_id = t.actor_id)
UNION ALL
SELECT 'film_cast_key' AS rule, count(*) AS violations FROM film_cast t
WHERE t.actor_id IS NULL OR t.film_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT actor_id, film_id FROM film_cast GROUP BY actor_id, film_id HAVING count(*) > 1) d WHERE d.actor_id = t.actor_id AND d.film_id = t.film_id)
UNION ALL
SELECT 'film_copies_key' AS rule, count(*) AS violations FROM film_copies t
WHERE t.inventory_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT inventory_id FROM film_copies GROUP BY inventory_id HAVING count(*) > 1) d WHERE d.inventory_id = t.inventory_id)
UNION ALL
SELECT 'renters_key' AS rule, count(*) AS violations FROM renters t
WHERE t.customer_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT customer_id FROM renters GROUP BY customer_id HAVING count(*) > 1) d WHERE d.customer_id = t.customer_id)
UNION ALL
SELECT 'rentals_key' AS rule, count(*) AS violations FROM rentals t
WHERE t.rental_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT rental_id FROM rentals GROUP BY rental_id HAVING count(*) > 1) d WHERE d.rental_id = t.rental_id)
UNION ALL
SELECT 'payments_key' AS rule, count(*) AS violations FROM payments t
WHERE t.payment_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT payment_id FROM payments GROUP BY payment_id HAVING count(*) > 1) d WHERE d.payment_id = t.payment_id)
UNION ALL
SELECT 'stores_key' AS rule, count(*) AS violations FROM stores t
WHERE t.store_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT store_id FROM stores GROUP BY store_id HAVING count(*) > 1) d WHERE d.store_id = t.store_id)
UNION ALL
SELECT 'staff_key' AS rule, count(*) AS violations FROM staff t
WHERE t.staff_id IS NULL OR EXISTS (SELECT 1 FROM (SELECT staff_id FROM staff GROUP BY staff_id HAVING count(*) > 1) d WHERE d.staff_id = t.staff_id)
UNION ALL
SELECT 'film_cast_actor_id_orphan', count(*) FROM film_cast t
WHERE t.actor_id IS NOT NULL AND t.actor_id NOT IN (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL)
UNION ALL
SELECT 'film_cast_film_id_orphan', count(*) FROM film_cast t
WHERE t.film_id IS NOT NULL AND t.film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
UNION ALL
SELECT 'film_copies_film_id_orphan', count(*) FROM film_copies t
WHERE t.film_id IS NOT NULL AND t.film_id NOT IN (SELECT film_id FROM films WHERE film_id IS NOT NULL)
UNION ALL
SELECT 'film_copies_store_id_orphan', count(*) FROM film_copies t
WHERE t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'renters_store_id_orphan', count(*) FROM renters t
WHERE t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'rentals_inventory_id_orphan', count(*) FROM rentals t
WHERE t.inventory_id IS NOT NULL AND t.inventory_id NOT IN (SELECT inventory_id FROM film_copies WHERE inventory_id IS NOT NULL)
UNION ALL
SELECT 'rentals_customer_id_orphan', count(*) FROM rentals t
WHERE t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM renters WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'rentals_staff_id_orphan', count(*) FROM rentals t
WHERE t.staff_id IS NOT NULL AND t.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL
SELECT 'payments_rental_id_orphan', count(*) FROM payments t
WHERE t.rental_id IS NOT NULL AND t.rental_id NOT IN (SELECT rental_id FROM rentals WHERE rental_id IS NOT NULL)
UNION ALL
SELECT 'payments_customer_id_orphan', count(*) FROM payments t
WHERE t.customer_id IS NOT NULL AND t.customer_id NOT IN (SELECT customer_id FROM renters WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'payments_staff_id_orphan', count(*) FROM payments t
WHERE t.staff_id IS NOT NULL AND t.staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL
SELECT 'staff_store_id_orphan', count(*) FROM staff t
WHERE t.store_id IS NOT NULL AND t.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
UNION ALL
SELECT 'stores_manager_staff_id_orphan', count(*) FROM stores t
WHERE t.manager_staff_id IS NOT NULL AND t.manager_staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL
SELECT 'films_rating_domain', count(*) FROM films WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL
SELECT 'rentals_return_before_rental', count(*) FROM rentals WHERE return_date < rental_date
