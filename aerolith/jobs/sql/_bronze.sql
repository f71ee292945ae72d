brf_all AS (SELECT CASE WHEN CAST(flight_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(flight_id AS VARCHAR) END AS flight_id, CASE WHEN CAST(airline AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(airline AS VARCHAR) END AS airline, CASE WHEN CAST(source AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(source AS VARCHAR) END AS source, CASE WHEN CAST(destination AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(destination AS VARCHAR) END AS destination, CASE WHEN CAST(departure_time AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(departure_time AS VARCHAR) END AS departure_time, CASE WHEN CAST(arrival_time AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(arrival_time AS VARCHAR) END AS arrival_time, CASE WHEN CAST(duration AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(duration AS VARCHAR) END AS duration, CAST((CASE WHEN CAST(flight_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(airline AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(source AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(destination AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(departure_time AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(arrival_time AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(duration AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) AS INTEGER) AS _nulled_cells, _ord FROM (SELECT *, row_number() OVER () AS _ord FROM flights_text) t),
brf AS (SELECT * FROM brf_all WHERE flight_id IS NOT NULL OR airline IS NOT NULL OR source IS NOT NULL OR destination IS NOT NULL OR departure_time IS NOT NULL OR arrival_time IS NOT NULL OR duration IS NOT NULL),
brb_all AS (SELECT CASE WHEN CAST(booking_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(booking_id AS VARCHAR) END AS booking_id, CASE WHEN CAST(flight_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(flight_id AS VARCHAR) END AS flight_id, CASE WHEN CAST(passenger_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(passenger_id AS VARCHAR) END AS passenger_id, CASE WHEN CAST(status AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(status AS VARCHAR) END AS status, CASE WHEN CAST(passport_number AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(passport_number AS VARCHAR) END AS passport_number, CASE WHEN CAST(emergency_contact_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(emergency_contact_name AS VARCHAR) END AS emergency_contact_name, CASE WHEN CAST(emergency_contact_phone AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(emergency_contact_phone AS VARCHAR) END AS emergency_contact_phone, CAST((CASE WHEN CAST(booking_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(flight_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(passenger_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(status AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(passport_number AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(emergency_contact_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(emergency_contact_phone AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) AS INTEGER) AS _nulled_cells, _ord FROM (SELECT *, row_number() OVER () AS _ord FROM bookings) t),
brb AS (SELECT * FROM brb_all WHERE booking_id IS NOT NULL OR flight_id IS NOT NULL OR passenger_id IS NOT NULL OR status IS NOT NULL OR passport_number IS NOT NULL OR emergency_contact_name IS NOT NULL OR emergency_contact_phone IS NOT NULL),
brp_all AS (SELECT CASE WHEN CAST(payment_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(payment_id AS VARCHAR) END AS payment_id, CASE WHEN CAST(booking_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(booking_id AS VARCHAR) END AS booking_id, CASE WHEN CAST(amount AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(amount AS VARCHAR) END AS amount, CASE WHEN CAST(payment_method AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(payment_method AS VARCHAR) END AS payment_method, CAST((CASE WHEN CAST(payment_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(booking_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(amount AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(payment_method AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) AS INTEGER) AS _nulled_cells, _ord FROM (SELECT *, row_number() OVER () AS _ord FROM payments) t),
brp AS (SELECT * FROM brp_all WHERE payment_id IS NOT NULL OR booking_id IS NOT NULL OR amount IS NOT NULL OR payment_method IS NOT NULL),
brs_all AS (SELECT CASE WHEN CAST(passenger_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(passenger_id AS VARCHAR) END AS passenger_id, CASE WHEN CAST(first_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(first_name AS VARCHAR) END AS first_name, CASE WHEN CAST(last_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(last_name AS VARCHAR) END AS last_name, CASE WHEN CAST(aadhaar_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(aadhaar_id AS VARCHAR) END AS aadhaar_id, CASE WHEN CAST(email AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(email AS VARCHAR) END AS email, CASE WHEN CAST(phone AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE CAST(phone AS VARCHAR) END AS phone, CAST((CASE WHEN CAST(passenger_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(first_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(last_name AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(aadhaar_id AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(email AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) + (CASE WHEN CAST(phone AS VARCHAR) IN ('', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 1 ELSE 0 END) AS INTEGER) AS _nulled_cells, _ord FROM (SELECT *, row_number() OVER () AS _ord FROM passengers) t),
brs AS (SELECT * FROM brs_all WHERE passenger_id IS NOT NULL OR first_name IS NOT NULL OR last_name IS NOT NULL OR aadhaar_id IS NOT NULL OR email IS NOT NULL OR phone IS NOT NULL)
