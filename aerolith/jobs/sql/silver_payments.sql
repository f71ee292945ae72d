WITH {{silver}}
SELECT payment_id, booking_id, amount, payment_method FROM slp
