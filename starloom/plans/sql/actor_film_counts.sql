SELECT a.actor_id, a.first_name, a.last_name, coalesce(c.films, 0) AS films
FROM actors a LEFT JOIN (
  SELECT actor_id, count(DISTINCT film_id) AS films FROM film_cast
  WHERE film_id IN (SELECT film_id FROM films) GROUP BY actor_id) c ON c.actor_id = a.actor_id
