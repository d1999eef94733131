WITH {fact}
SELECT sales_key, date_key, customer_key, movie_key, store_key, sales_amount FROM fact
