SELECT 'flights' AS table_name, 'flight_id' AS key_column, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT flight_id FROM flights) d) AS BIGINT) AS duplicate_rows, count(*) AS total_rows FROM flights
UNION ALL SELECT 'bookings' AS table_name, 'booking_id' AS key_column, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT booking_id FROM bookings) d) AS BIGINT) AS duplicate_rows, count(*) AS total_rows FROM bookings
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS key_column, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM payments) d) AS BIGINT) AS duplicate_rows, count(*) AS total_rows FROM payments
UNION ALL SELECT 'passengers' AS table_name, 'passenger_id' AS key_column, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT passenger_id FROM passengers) d) AS BIGINT) AS duplicate_rows, count(*) AS total_rows FROM passengers
