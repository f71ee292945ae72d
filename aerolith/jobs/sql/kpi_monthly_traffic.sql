WITH {{audited_flights}}
SELECT strftime(departure_time, '%Y-%m') AS month, count(*) AS flights, count(duration_hours) AS timed_flights,
       round(avg(duration_hours), 6) AS avg_duration_hours, CAST(count_if(is_overnight) AS BIGINT) AS overnight_flights,
       CAST(count_if(duration_anomaly_flag) AS BIGINT) AS outliers
FROM af WHERE departure_time IS NOT NULL GROUP BY 1
