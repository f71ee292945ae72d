WITH {{gold}}
SELECT (SELECT count(*) FROM gfb) AS total_bookings, (SELECT coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE), 0.0) FROM gfp WHERE is_valid_payment) AS total_revenue,
       (SELECT round(avg(calculated_duration_hours), 6) FROM gdf) AS avg_flight_duration_hours,
       (SELECT CASE WHEN count(*) > 0 THEN round(CAST(count_if(status = 'CANCELLED') AS DOUBLE) / count(*) * 100, 6) END FROM gfb) AS cancellation_rate_pct
