WITH cast_films AS (
  SELECT fc.actor_id, f.title, unnest(list_distinct(f.categories)) AS category
  FROM film_cast fc JOIN films f ON f.film_id = fc.film_id
),
per_category AS (
  SELECT actor_id, category, array_to_string(list_sort(list(title)), ', ') AS titles
  FROM cast_films WHERE category IS NOT NULL
  GROUP BY actor_id, category
),
info AS (
  SELECT actor_id, array_to_string(list_sort(list(DISTINCT category || ': ' || titles)), ', ') AS film_info
  FROM per_category GROUP BY actor_id
)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info
FROM actors a LEFT JOIN info i ON i.actor_id = a.actor_id
