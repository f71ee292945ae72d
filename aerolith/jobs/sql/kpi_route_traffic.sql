WITH {{audited_flights}}
SELECT source, destination, route, flight_count, round(avg_duration_hours, 6) AS avg_duration_hours, anomaly_count FROM (SELECT source, destination, source || '-' || destination AS route, count(flight_id) AS flight_count,
       avg(duration_hours) AS avg_duration_hours, CAST(count_if(duration_anomaly_flag) AS BIGINT) AS anomaly_count
FROM af WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY source, destination) t
