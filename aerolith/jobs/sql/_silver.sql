{{bronze}},
slf_clean AS (
  SELECT nullif(upper(regexp_replace(flight_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'NAN') AS flight_id,
         CASE WHEN airline IS NULL OR array_to_string(list_transform(regexp_extract_all(regexp_replace(airline, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') IN ('', 'Nan', 'Unknown') THEN 'Unknown' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(airline, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS airline,
         source, destination, departure_time, arrival_time, duration,
         (round_even(((CASE WHEN _d < 0 THEN _d + 86400 ELSE _d END) / 3600.0) * 100, 0) / 100) AS calculated_duration_hours, _ord
  FROM (SELECT *, (CASE WHEN regexp_matches(arrival_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$') THEN (CAST(regexp_extract(arrival_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 1) AS INTEGER) % 12 + CASE WHEN upper(regexp_extract(arrival_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 4)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(arrival_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 2) AS INTEGER) * 60 + CAST(regexp_extract(arrival_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 3) AS INTEGER) WHEN regexp_matches(arrival_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$') THEN CAST(regexp_extract(arrival_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(arrival_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 2) AS INTEGER) * 60 + CAST(regexp_extract(arrival_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 3) AS INTEGER) END) - (CASE WHEN regexp_matches(departure_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$') THEN (CAST(regexp_extract(departure_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 1) AS INTEGER) % 12 + CASE WHEN upper(regexp_extract(departure_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 4)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(departure_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^(?i)(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])\s+([AP]M)$', 3) AS INTEGER) WHEN regexp_matches(departure_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$') THEN CAST(regexp_extract(departure_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 1) AS INTEGER) * 3600 + CAST(regexp_extract(departure_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 2) AS INTEGER) * 60 + CAST(regexp_extract(departure_time, '^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])$', 3) AS INTEGER) END) AS _d FROM brf) t),
slf AS (SELECT * EXCLUDE (_key_no) FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY _ord) AS _key_no FROM slf_clean) t WHERE _key_no = 1),
slb_clean AS (
  SELECT booking_id, flight_id, passenger_id, (CASE WHEN upper(regexp_replace(status, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IS NULL OR upper(regexp_replace(status, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('', 'NAN') THEN 'UNKNOWN' WHEN upper(regexp_replace(status, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'INVALID' THEN 'CANCELLED' ELSE upper(regexp_replace(status, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END) AS status, (CASE WHEN passport_number IS NULL OR regexp_matches(passport_number, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN passport_number WHEN length(passport_number) >= 4 THEN repeat('X', length(passport_number) - 4) || right(passport_number, 4) ELSE 'XXXX' END) AS passport_number,
         emergency_contact_name, (CASE WHEN emergency_contact_phone IS NULL OR regexp_matches(emergency_contact_phone, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN emergency_contact_phone WHEN length(emergency_contact_phone) >= 4 THEN left(emergency_contact_phone, 4) || 'XXXXX' || right(emergency_contact_phone, 4) ELSE 'XXXXX' END) AS emergency_contact_phone, _ord FROM brb),
slb AS (SELECT * EXCLUDE (_key_no) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY _ord) AS _key_no FROM slb_clean) t WHERE _key_no = 1),
slp_clean AS (SELECT payment_id, booking_id, (CASE WHEN coalesce(regexp_matches(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) THEN TRY_CAST(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS amount, payment_method, _ord FROM brp),
slp AS (SELECT * EXCLUDE (_key_no) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _ord) AS _key_no FROM slp_clean) t WHERE _key_no = 1),
sls_clean AS (
  SELECT passenger_id, array_to_string(list_transform(regexp_extract_all(regexp_replace(first_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS first_name, array_to_string(list_transform(regexp_extract_all(regexp_replace(last_name, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') AS last_name,
         (CASE WHEN aadhaar_id IS NULL OR regexp_matches(aadhaar_id, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN aadhaar_id ELSE sha256(aadhaar_id) END) AS aadhaar_id, (CASE WHEN email IS NULL OR regexp_matches(email, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN email WHEN len(string_split(email, '@')) = 2 THEN left(string_split(email, '@')[1], 1) || '***@' || string_split(email, '@')[2] ELSE '***' END) AS email, (CASE WHEN phone IS NULL OR regexp_matches(phone, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$') THEN phone WHEN length(phone) >= 4 THEN left(phone, 4) || 'XXXXX' || right(phone, 4) ELSE 'XXXXX' END) AS phone, _ord FROM brs),
sls AS (SELECT * EXCLUDE (_key_no) FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY _ord) AS _key_no FROM sls_clean) t WHERE _key_no = 1)
