SELECT 'bookings' AS child_table, 'flight_id' AS child_column, 'flights' AS parent_table, 'flight_id' AS parent_column, count(*) AS orphan_rows FROM bookings x WHERE NOT EXISTS (SELECT 1 FROM flights y WHERE y.flight_id IS NOT DISTINCT FROM x.flight_id)
UNION ALL SELECT 'bookings' AS child_table, 'passenger_id' AS child_column, 'passengers' AS parent_table, 'passenger_id' AS parent_column, count(*) AS orphan_rows FROM bookings x WHERE NOT EXISTS (SELECT 1 FROM passengers y WHERE y.passenger_id IS NOT DISTINCT FROM x.passenger_id)
UNION ALL SELECT 'payments' AS child_table, 'booking_id' AS child_column, 'bookings' AS parent_table, 'booking_id' AS parent_column, count(*) AS orphan_rows FROM payments x WHERE NOT EXISTS (SELECT 1 FROM bookings y WHERE y.booking_id IS NOT DISTINCT FROM x.booking_id)
