SELECT * FROM (
SELECT 'flights' AS table_name, 'flight_id' AS column_name, CAST(count_if(flight_id IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'airline' AS column_name, CAST(count_if(airline IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'source' AS column_name, CAST(count_if(source IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'destination' AS column_name, CAST(count_if(destination IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'departure_time' AS column_name, CAST(count_if(departure_time IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'arrival_time' AS column_name, CAST(count_if(arrival_time IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'flights' AS table_name, 'duration' AS column_name, CAST(count_if(duration IS NULL) AS BIGINT) AS null_count FROM flights
UNION ALL SELECT 'bookings' AS table_name, 'booking_id' AS column_name, CAST(count_if(booking_id IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'flight_id' AS column_name, CAST(count_if(flight_id IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'passenger_id' AS column_name, CAST(count_if(passenger_id IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'status' AS column_name, CAST(count_if(status IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'passport_number' AS column_name, CAST(count_if(passport_number IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'emergency_contact_name' AS column_name, CAST(count_if(emergency_contact_name IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'bookings' AS table_name, 'emergency_contact_phone' AS column_name, CAST(count_if(emergency_contact_phone IS NULL) AS BIGINT) AS null_count FROM bookings
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, CAST(count_if(payment_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'booking_id' AS column_name, CAST(count_if(booking_id IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'amount' AS column_name, CAST(count_if(amount IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_method' AS column_name, CAST(count_if(payment_method IS NULL) AS BIGINT) AS null_count FROM payments
UNION ALL SELECT 'passengers' AS table_name, 'passenger_id' AS column_name, CAST(count_if(passenger_id IS NULL) AS BIGINT) AS null_count FROM passengers
UNION ALL SELECT 'passengers' AS table_name, 'first_name' AS column_name, CAST(count_if(first_name IS NULL) AS BIGINT) AS null_count FROM passengers
UNION ALL SELECT 'passengers' AS table_name, 'last_name' AS column_name, CAST(count_if(last_name IS NULL) AS BIGINT) AS null_count FROM passengers
UNION ALL SELECT 'passengers' AS table_name, 'aadhaar_id' AS column_name, CAST(count_if(aadhaar_id IS NULL) AS BIGINT) AS null_count FROM passengers
UNION ALL SELECT 'passengers' AS table_name, 'email' AS column_name, CAST(count_if(email IS NULL) AS BIGINT) AS null_count FROM passengers
UNION ALL SELECT 'passengers' AS table_name, 'phone' AS column_name, CAST(count_if(phone IS NULL) AS BIGINT) AS null_count FROM passengers
) t WHERE null_count > 0
