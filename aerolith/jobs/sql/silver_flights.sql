WITH {{silver}}
SELECT flight_id, airline, source, destination, departure_time, arrival_time, duration, calculated_duration_hours FROM slf
