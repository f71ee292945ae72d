WITH {{gold}},
paid AS (SELECT booking_id, sum(CAST(amount AS DECIMAL(38,6))) AS amount FROM gfp WHERE is_valid_payment AND booking_id IS NOT NULL GROUP BY booking_id),
f AS (
  SELECT grouping(airline, source, destination) AS g, airline, source, destination, count(*) AS flights, CAST(sum(CAST(calculated_duration_hours AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(calculated_duration_hours), 0) AS hours
  FROM gdf GROUP BY CUBE (airline, source, destination)),
b AS (
  SELECT grouping(airline, source, destination) AS g, airline, source, destination, count(*) AS bookings, count(DISTINCT passenger_id) AS passengers,
         100.0 * count_if(status = 'CANCELLED') / count(*) AS cancelled, sum(paid.amount) AS revenue
  FROM gfb LEFT JOIN paid ON gfb.booking_id = paid.booking_id GROUP BY CUBE (airline, source, destination))
SELECT concat_ws(',', CASE WHEN coalesce(f.g, b.g) & 4 = 0 THEN 'airline' END, CASE WHEN coalesce(f.g, b.g) & 2 = 0 THEN 'source' END,
                 CASE WHEN coalesce(f.g, b.g) & 1 = 0 THEN 'destination' END) AS level,
       coalesce(f.airline, b.airline) AS airline, coalesce(f.source, b.source) AS source, coalesce(f.destination, b.destination) AS destination,
       coalesce(flights, 0) AS flights, round(hours, 6) AS avg_duration_hours, coalesce(bookings, 0) AS bookings,
       coalesce(passengers, 0) AS passengers, round(cancelled, 6) AS cancellation_rate_pct, coalesce(CAST(revenue AS DOUBLE), 0.0) AS revenue
FROM f FULL JOIN b ON f.g = b.g AND f.airline IS NOT DISTINCT FROM b.airline AND f.source IS NOT DISTINCT FROM b.source
  AND f.destination IS NOT DISTINCT FROM b.destination
