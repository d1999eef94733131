WITH ids AS (SELECT store_id AS old, row_number() OVER (ORDER BY country, city, store_id) AS new FROM stores)
SELECT old AS old_store_id, new AS store_id,
       (SELECT count(*) FROM renters WHERE store_id = old) AS renters,
       (SELECT count(*) FROM film_copies WHERE store_id = old) AS film_copies,
       (SELECT count(*) FROM staff WHERE store_id = old) AS staff
FROM ids
