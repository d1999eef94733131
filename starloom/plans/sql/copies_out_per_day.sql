WITH last_day AS (SELECT CAST(greatest(max(rental_date), max(return_date)) AS DATE) AS d FROM rentals),
days AS (
  SELECT DISTINCT store_id, inventory_id, unnest(range(CAST(rental_date AS DATE), coalesce(CAST(return_date AS DATE), (SELECT d FROM last_day)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
  FROM rentals JOIN film_copies USING (inventory_id)
)
SELECT store_id, CAST(day AS DATE) AS day, count(*) AS copies_out,
       (SELECT count(*) FROM film_copies c WHERE c.store_id = days.store_id) AS copies_held
FROM days GROUP BY store_id, day
