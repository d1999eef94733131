WITH {film_terms}
SELECT film_id, terms FROM film_terms
