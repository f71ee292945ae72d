WITH {{audited_flights}},
e AS (SELECT flight_id, min(saved_at) AS entered_at FROM flight_entries GROUP BY flight_id)
SELECT f.flight_id, f.airline, f.route, f.departure_time, e.entered_at,
       date_diff('microsecond', f.departure_time, e.entered_at) / 3600000000.0 AS hours_late
FROM af f JOIN e ON f.flight_id = e.flight_id WHERE f.flight_id = f._original_id AND e.entered_at > f.departure_time
