SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date,
       CAST(year(d) AS SMALLINT) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month,
       CAST(day(d) AS SMALLINT) AS day,
       CAST(weekofyear(d) AS SMALLINT) AS week,
       isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT CAST(payment_date AS DATE) AS d FROM payments WHERE payment_date IS NOT NULL)
