WITH {{anomaly_log}},
rt AS (SELECT DISTINCT source, destination FROM af WHERE source IS NOT NULL AND destination IS NOT NULL)
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'fact_flights' AS table_name, (SELECT count(*) FROM af) AS row_count
  UNION ALL SELECT 'dim_bookings', (SELECT count(*) FROM ab)
  UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM ap)
  UNION ALL SELECT 'dim_passengers', (SELECT count(*) FROM apass)
  UNION ALL SELECT 'overall_duration', 6
  UNION ALL SELECT 'duration_by_airline', (SELECT count(DISTINCT airline) FROM af)
  UNION ALL SELECT 'route_traffic', (SELECT count(*) FROM rt)
  UNION ALL SELECT 'airline_distribution', (SELECT count(DISTINCT airline) FROM af)
  UNION ALL SELECT 'anomalies_summary', (SELECT count(DISTINCT issue) FROM alog)
  UNION ALL SELECT 'booking_status', (SELECT count(DISTINCT status) FROM ab)
  UNION ALL SELECT 'revenue_by_payment_method', (SELECT count(DISTINCT payment_method) FROM ap)
  UNION ALL SELECT 'anomaly_log', (SELECT count(*) FROM alog)
  UNION ALL SELECT 'passenger_id_conflicts', (SELECT count(*) FROM pconf)) t
