WITH {{audited_flights}}
SELECT airline, round(avg(duration_hours), 6) AS avg_duration_hours, count(duration_hours) AS flight_count
FROM af WHERE airline IS NOT NULL GROUP BY airline
