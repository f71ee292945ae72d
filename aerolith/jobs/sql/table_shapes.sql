SELECT 'flights' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM flights
UNION ALL SELECT 'flights_text', count(*), CAST(7 AS INTEGER) FROM flights_text
UNION ALL SELECT 'bookings', count(*), CAST(7 AS INTEGER) FROM bookings
UNION ALL SELECT 'payments', count(*), CAST(4 AS INTEGER) FROM payments
UNION ALL SELECT 'passengers', count(*), CAST(6 AS INTEGER) FROM passengers
