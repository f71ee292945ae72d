WITH {{audited_flights}}
SELECT flight_id, airline, source, destination, departure_time, arrival_time, duration FROM fl_dropped
