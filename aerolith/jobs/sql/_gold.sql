{{silver}},
gdf AS (SELECT flight_id, airline, source, destination, calculated_duration_hours FROM slf),
gfb AS (
  SELECT b.booking_id, b.flight_id, b.passenger_id, b.status, b.passport_number, b.emergency_contact_name, b.emergency_contact_phone,
         f.airline, f.source, f.destination, f.calculated_duration_hours,
         CASE WHEN f.calculated_duration_hours > 4.0 THEN 'Yes' ELSE 'No' END AS is_long_haul_anomaly
  FROM slb b LEFT JOIN gdf f ON b.flight_id = f.flight_id),
gfp AS (SELECT payment_id, booking_id, amount, payment_method, amount IS NOT NULL AS is_valid_payment FROM slp)
