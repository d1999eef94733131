SELECT r.rental_id, r.customer_id, c.first_name || ' ' || c.last_name AS name, c.phone, f.title,
       CAST(trunc((epoch(TIMESTAMP '2020-03-01 00:00:00')
                   - epoch(r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)))) / 86400) AS INTEGER) AS days_overdue
FROM rentals r
JOIN film_copies fc ON fc.inventory_id = r.inventory_id
JOIN films f ON f.film_id = fc.film_id
JOIN renters c ON c.customer_id = r.customer_id
WHERE r.return_date IS NULL
  AND r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) < TIMESTAMP '2020-03-01 00:00:00'
