SELECT s.store_id AS store_key, s.store_id, s.address, s.address2, s.district, s.city, s.country,
       s.postal_code, m.first_name AS manager_first_name, m.last_name AS manager_last_name,
       DATE '2020-03-01' AS start_date, DATE '9999-12-31' AS end_date
FROM stores s LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
