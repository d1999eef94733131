WITH cast_text AS (
  SELECT fc.film_id, array_to_string(list_sort(list(a.first_name || ' ' || a.last_name)), ', ') AS actors
  FROM film_cast fc JOIN actors a ON a.actor_id = fc.actor_id
  GROUP BY fc.film_id
)
SELECT f.film_id AS fid, f.title, f.description, unnest(list_distinct(f.categories)) AS category,
       f.rental_rate AS price, f.length, f.rating, ct.actors
FROM films f JOIN cast_text ct ON ct.film_id = f.film_id
