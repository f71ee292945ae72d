WITH {{audited_flights}}
SELECT flight_id, CAST(coalesce(_days_fit, 3) AS INTEGER) AS days_added, _days_fit IS NOT NULL AS fitted,
       duration_hours, arrival_time
FROM fl_repaired WHERE _repaired
