WITH {{audited_flights}}
SELECT flight_id, CAST(_days_fit AS INTEGER) AS days_added,
       CASE WHEN _days_fit IS NULL THEN _raw_arrival ELSE _raw_arrival + to_days(CAST(_days_fit AS INTEGER)) END AS arrival_time,
       (_raw_us + _days_fit * 86400000000) / 3600000000.0 AS duration_hours, coalesce(_days_fit > 0, false) AS repaired
FROM fl_repaired
