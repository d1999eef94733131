film_terms AS (
  SELECT film_id, title,
         list_sort(list_distinct(list_filter(
           list_transform(regexp_extract_all(concat_ws(' ', title, description), '[\p{L}\p{Nd}]+'), lambda w: lower(w)),
           lambda w: NOT list_contains(['a', 'an', 'and', 'in', 'of', 'the', 'to', 'who', 'must'], w)))) AS terms
  FROM films
)
