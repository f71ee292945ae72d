ps_raw AS (SELECT *, row_number() OVER () AS _ord FROM passengers),
ps_numbered AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY _ord) AS _id_no FROM ps_raw),
apass AS (
  SELECT passenger_id, first_name, coalesce(last_name, 'UNKNOWN') AS last_name,
         coalesce(length(aadhaar_id) <> 12, true) AS aadhaar_invalid_format,
         (CASE WHEN aadhaar_id IS NOT NULL THEN sha256('${salt}' || aadhaar_id)[1:16] END) AS aadhaar_id_hash, (CASE WHEN email IS NULL THEN NULL WHEN len(string_split(email, '@')) = 2 THEN (CASE WHEN length(string_split(email, '@')[1]) > 2 THEN left(string_split(email, '@')[1], 1) || repeat('*', length(string_split(email, '@')[1]) - 2) || right(string_split(email, '@')[1], 1) WHEN length(string_split(email, '@')[1]) >= 1 THEN left(string_split(email, '@')[1], 1) || '*' ELSE '*' END) || '@' || string_split(email, '@')[2] ELSE '***' END) AS email_masked,
         (CASE WHEN phone IS NULL THEN NULL WHEN length(phone) > 8 THEN left(phone, 6) || repeat('*', length(phone) - 8) || right(phone, 2) ELSE repeat('*', length(phone)) END) AS phone_masked, aadhaar_id AS _aadhaar, _ord
  FROM ps_numbered WHERE _id_no = 1),
pconf AS (
  SELECT passenger_id, first_name, last_name, (CASE WHEN aadhaar_id IS NOT NULL THEN sha256('${salt}' || aadhaar_id)[1:16] END) AS aadhaar_id_hash,
         (CASE WHEN email IS NULL THEN NULL WHEN len(string_split(email, '@')) = 2 THEN (CASE WHEN length(string_split(email, '@')[1]) > 2 THEN left(string_split(email, '@')[1], 1) || repeat('*', length(string_split(email, '@')[1]) - 2) || right(string_split(email, '@')[1], 1) WHEN length(string_split(email, '@')[1]) >= 1 THEN left(string_split(email, '@')[1], 1) || '*' ELSE '*' END) || '@' || string_split(email, '@')[2] ELSE '***' END) AS email_masked, (CASE WHEN phone IS NULL THEN NULL WHEN length(phone) > 8 THEN left(phone, 6) || repeat('*', length(phone) - 8) || right(phone, 2) ELSE repeat('*', length(phone)) END) AS phone_masked, email AS _email, _ord
  FROM ps_numbered WHERE _id_no > 1)
