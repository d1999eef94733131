WITH {film_terms}
SELECT film_id, title FROM film_terms WHERE list_contains(terms, 'harbor') AND list_contains(terms, 'tale')
