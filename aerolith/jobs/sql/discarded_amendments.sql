WITH {{silver}},
b AS (SELECT *, first_value(status) OVER w AS kept, row_number() OVER w AS n FROM slb_clean WINDOW w AS (PARTITION BY booking_id ORDER BY _ord)),
p AS (SELECT *, first_value(amount) OVER w AS kept, row_number() OVER w AS n FROM slp_clean WINDOW w AS (PARTITION BY payment_id ORDER BY _ord))
SELECT 'bookings' AS table_name, booking_id AS record_key, kept AS kept_status, status AS later_status,
       CAST(NULL AS DOUBLE) AS kept_amount, CAST(NULL AS DOUBLE) AS later_amount
FROM b WHERE n > 1 AND status IS DISTINCT FROM kept
UNION ALL
SELECT 'payments', payment_id, NULL, NULL, kept, amount FROM p WHERE n > 1 AND amount IS DISTINCT FROM kept
