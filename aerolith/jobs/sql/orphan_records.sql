SELECT 'bookings' AS child_table, x.booking_id AS record_key, 'flight_id' AS ref_column, x.flight_id AS ref_value FROM bookings x WHERE NOT EXISTS (SELECT 1 FROM flights y WHERE y.flight_id IS NOT DISTINCT FROM x.flight_id)
UNION ALL SELECT 'bookings' AS child_table, x.booking_id AS record_key, 'passenger_id' AS ref_column, x.passenger_id AS ref_value FROM bookings x WHERE NOT EXISTS (SELECT 1 FROM passengers y WHERE y.passenger_id IS NOT DISTINCT FROM x.passenger_id)
UNION ALL SELECT 'payments' AS child_table, x.payment_id AS record_key, 'booking_id' AS ref_column, x.booking_id AS ref_value FROM payments x WHERE NOT EXISTS (SELECT 1 FROM bookings y WHERE y.booking_id IS NOT DISTINCT FROM x.booking_id)
