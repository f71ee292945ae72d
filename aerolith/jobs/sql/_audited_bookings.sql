bk_raw AS (SELECT *, row_number() OVER () AS _ord FROM bookings),
ab AS (
  SELECT booking_id, flight_id, passenger_id,
         CASE WHEN status IS NULL OR status = 'INVALID' THEN 'UNKNOWN' ELSE status END AS status,
         (status IS NULL OR status = 'INVALID') AS status_reported_missing,
         (CASE WHEN passport_number IS NOT NULL THEN sha256('${salt}' || passport_number)[1:16] END) AS passport_number_hash, _ord
  FROM bk_raw)
