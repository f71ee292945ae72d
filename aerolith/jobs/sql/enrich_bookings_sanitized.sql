WITH {{silver}},
fk AS (SELECT * EXCLUDE (_k_no) FROM (SELECT *, row_number() OVER (PARTITION BY _key ORDER BY _ord) AS _k_no
       FROM (SELECT *, nullif(regexp_replace(upper(flight_id), '[^A-Z0-9]', '', 'g'), '') AS _key FROM slf) t WHERE _key IS NOT NULL) u WHERE _k_no = 1)
SELECT b.booking_id, b.flight_id, f.airline, f.source, f.destination, f.calculated_duration_hours,
       CASE WHEN f.calculated_duration_hours > 4.0 THEN 'Yes' ELSE 'No' END AS is_long_haul_anomaly
FROM slb b LEFT JOIN fk f ON nullif(regexp_replace(upper(b.flight_id), '[^A-Z0-9]', '', 'g'), '') = f._key
