WITH {{gold}}
SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dim_flight' AS table_name, (SELECT count(*) FROM gdf) AS row_count
  UNION ALL SELECT 'dim_passenger', (SELECT count(*) FROM sls)
  UNION ALL SELECT 'fact_bookings', (SELECT count(*) FROM gfb)
  UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM gfp)
  UNION ALL SELECT 'kpi_avg_duration_by_airline', (SELECT count(DISTINCT airline) FROM gdf)
  UNION ALL SELECT 'kpi_route_traffic', (SELECT count(*) FROM (SELECT DISTINCT source, destination FROM gfb WHERE source IS NOT NULL AND destination IS NOT NULL) t)
  UNION ALL SELECT 'kpi_airline_distribution', (SELECT count(DISTINCT airline) FROM gdf)
  UNION ALL SELECT 'kpi_cancellation_rate', (SELECT count(DISTINCT airline) FROM gfb)) t
