WITH {{silver}},
{{audited_flights}}
SELECT s.flight_id, s.calculated_duration_hours AS medallion_hours, (round_even((a.duration_hours) * 100, 0) / 100) AS audited_hours
FROM slf s JOIN af a ON s.flight_id = a.flight_id
WHERE s.flight_id IS NOT NULL AND ((s.calculated_duration_hours IS NULL) <> ((round_even((a.duration_hours) * 100, 0) / 100) IS NULL)
   OR s.calculated_duration_hours <> (round_even((a.duration_hours) * 100, 0) / 100))
