WITH {{audited_payments}}
SELECT payment_id, booking_id, amount, payment_method, amount_reported_invalid FROM ap
