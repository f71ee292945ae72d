{{audited_flights}},
{{audited_bookings}},
{{audited_payments}},
{{audited_passengers}},
alog AS (
  SELECT 'flights' AS "table", flight_id AS record_key, 'exact_duplicate_row_dropped' AS issue, '' AS detail FROM fl_dropped
  UNION ALL
  SELECT 'flights', _original_id, 'flight_id_collision_disambiguated', 'reassigned -> ' || flight_id FROM af WHERE _original_id <> flight_id
  UNION ALL
  SELECT 'flights', flight_id, 'airline_missing_or_unknown', '' FROM af WHERE airline_reported_missing
  UNION ALL
  SELECT 'flights', flight_id, 'corrupted_arrival_date_corrected', 'duration_hours=' || coalesce(printf('%.2f', (round_even((duration_hours) * 100, 0) / 100)), 'nan') FROM af WHERE _repaired
  UNION ALL
  SELECT 'bookings', booking_id, 'status_missing_or_invalid', '' FROM ab WHERE status_reported_missing
  UNION ALL
  SELECT 'payments', payment_id, 'amount_missing_or_invalid', CASE WHEN _raw_amount IS NULL THEN 'raw_value=nan' ELSE 'raw_value=''' || _raw_amount || '''' END FROM ap WHERE amount_reported_invalid
  UNION ALL
  SELECT 'passengers', passenger_id, 'passenger_id_reused_conflicting_record',
         'name=' || coalesce(first_name, 'nan') || ' ' || coalesce(last_name, 'nan') || ', email=' || coalesce(email_masked, 'nan') FROM pconf
  UNION ALL
  SELECT 'passengers', passenger_id, 'aadhaar_id_invalid_length', 'len=' || CAST(coalesce(length(_aadhaar), 3) AS VARCHAR) FROM apass WHERE aadhaar_invalid_format)
