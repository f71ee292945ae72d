WITH {{anomaly_log}}
SELECT metric, round(value, 6) AS value FROM (
  SELECT 'flights_raw_rows' AS metric, CAST((SELECT count(*) FROM flights) AS DOUBLE) AS value
  UNION ALL SELECT 'flights_clean_rows', CAST((SELECT count(*) FROM af) AS DOUBLE)
  UNION ALL SELECT 'flights_removed_rows', CAST((SELECT count(*) FROM flights) - (SELECT count(*) FROM af) AS DOUBLE)
  UNION ALL SELECT 'bookings_raw_rows', CAST((SELECT count(*) FROM bookings) AS DOUBLE)
  UNION ALL SELECT 'bookings_clean_rows', CAST((SELECT count(*) FROM ab) AS DOUBLE)
  UNION ALL SELECT 'bookings_removed_rows', CAST((SELECT count(*) FROM bookings) - (SELECT count(*) FROM ab) AS DOUBLE)
  UNION ALL SELECT 'payments_raw_rows', CAST((SELECT count(*) FROM payments) AS DOUBLE)
  UNION ALL SELECT 'payments_clean_rows', CAST((SELECT count(*) FROM ap) AS DOUBLE)
  UNION ALL SELECT 'payments_removed_rows', CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM ap) AS DOUBLE)
  UNION ALL SELECT 'passengers_raw_rows', CAST((SELECT count(*) FROM passengers) AS DOUBLE)
  UNION ALL SELECT 'passengers_clean_rows', CAST((SELECT count(*) FROM apass) AS DOUBLE)
  UNION ALL SELECT 'passengers_removed_rows', CAST((SELECT count(*) FROM passengers) - (SELECT count(*) FROM apass) AS DOUBLE)
  UNION ALL SELECT 'anomalies_total', CAST(count(*) AS DOUBLE) FROM alog
  UNION ALL SELECT 'anomalies_' || issue, CAST(count(*) AS DOUBLE) FROM alog GROUP BY issue
  UNION ALL SELECT 'avg_flight_duration_hours', avg(duration_hours) FROM af
  UNION ALL SELECT 'duration_outliers', CAST(count_if(duration_anomaly_flag) AS DOUBLE) FROM af) t
