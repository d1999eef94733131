fact AS (
  SELECT p.payment_id AS sales_key,
         CAST(year(p.payment_date) * 10000 + month(p.payment_date) * 100 + day(p.payment_date) AS INTEGER) AS date_key,
         p.customer_id AS customer_key,
         c.film_id AS movie_key,
         c.store_id AS store_key,
         CAST(p.amount AS DECIMAL(18,2)) AS sales_amount,
         p.payment_date
  FROM payments p
  JOIN rentals r ON r.rental_id = p.rental_id
  JOIN film_copies c ON c.inventory_id = r.inventory_id
  WHERE c.film_id IN (SELECT film_id FROM films)
    AND p.customer_id IN (SELECT customer_id FROM renters)
    AND c.store_id IN (SELECT store_id FROM stores)
)
