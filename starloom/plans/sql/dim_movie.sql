SELECT film_id AS movie_key, film_id, title, description, release_year, language, original_language,
       rental_duration, length, rating, array_to_string(special_features, ',') AS special_features
FROM films
