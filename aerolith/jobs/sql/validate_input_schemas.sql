WITH required(table_name, column_name) AS (VALUES
  ('flights', 'flight_id'),
  ('flights', 'airline'),
  ('flights', 'source'),
  ('flights', 'destination'),
  ('flights', 'departure_time'),
  ('flights', 'arrival_time'),
  ('flights', 'duration'),
  ('bookings', 'booking_id'),
  ('bookings', 'flight_id'),
  ('bookings', 'passenger_id'),
  ('bookings', 'status'),
  ('bookings', 'passport_number'),
  ('bookings', 'emergency_contact_name'),
  ('bookings', 'emergency_contact_phone'),
  ('payments', 'payment_id'),
  ('payments', 'booking_id'),
  ('payments', 'amount'),
  ('payments', 'payment_method'),
  ('passengers', 'passenger_id'),
  ('passengers', 'first_name'),
  ('passengers', 'last_name'),
  ('passengers', 'aadhaar_id'),
  ('passengers', 'email'),
  ('passengers', 'phone')),
found AS (SELECT table_name, column_name, data_type FROM information_schema.columns
          WHERE table_name IN ('flights', 'bookings', 'payments', 'passengers'))
SELECT r.table_name, r.column_name, f.column_name IS NOT NULL AS present,
       CASE f.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'DATE' THEN 'date' ELSE lower(f.data_type) END AS data_type
FROM required r LEFT JOIN found f ON r.table_name = f.table_name AND r.column_name = f.column_name
