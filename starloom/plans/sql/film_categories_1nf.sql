SELECT film_id, CAST(generate_subscripts(categories, 1) - 1 AS INTEGER) AS position, unnest(categories) AS category
FROM films
