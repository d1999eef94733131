SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2,
       district, city, country, postal_code, phone, CAST(active AS SMALLINT) AS active,
       CAST(create_date AS TIMESTAMP) AS create_date,
       DATE '2020-03-01' AS start_date, DATE '9999-12-31' AS end_date
FROM renters
