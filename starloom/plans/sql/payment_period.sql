SELECT min(payment_date) AS first_payment, max(payment_date) AS last_payment FROM payments
