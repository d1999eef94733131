WITH {payment_film},
film_categories AS (SELECT film_id, unnest(list_distinct(categories)) AS category FROM films)
SELECT fc.category, CAST(sum(pf.amount) AS DECIMAL(18,2)) AS total_sales
FROM payment_film pf JOIN film_categories fc ON fc.film_id = pf.film_id
GROUP BY fc.category
