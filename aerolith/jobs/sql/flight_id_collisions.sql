WITH {{audited_flights}}
SELECT _original_id AS original_id, flight_id AS new_id, departure_time, airline
FROM (SELECT _original_id, _new_id AS flight_id, departure_time, airline FROM fl_renamed) t WHERE original_id <> new_id
