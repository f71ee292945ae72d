WITH {{audited_flights}}
SELECT metric, round(value, 6) AS value FROM (
  SELECT 1 AS k, 'Average Flight Duration (hrs)' AS metric, avg(duration_hours) AS value FROM af
  UNION ALL SELECT 2, 'Median Flight Duration (hrs)', quantile_cont(duration_hours, 0.5) FROM af
  UNION ALL SELECT 3, 'Min Duration (hrs)', min(duration_hours) FROM af
  UNION ALL SELECT 4, 'Max Duration (hrs)', max(duration_hours) FROM af
  UNION ALL SELECT 5, 'Overnight Flights', CAST(count_if(is_overnight) AS DOUBLE) FROM af
  UNION ALL SELECT 6, 'Total Flights', CAST(count(*) AS DOUBLE) FROM af) t
