WITH {{audited_flights}}
SELECT flight_id, airline, source, destination, departure_time, arrival_time, duration_hours, is_overnight
FROM af ORDER BY _ord LIMIT 5
