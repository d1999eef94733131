SELECT first_name || ' ' || last_name AS cashier_name, sum(amount) AS total FROM payments JOIN staff USING (staff_id) GROUP BY 1
