WITH {{silver}}, {{audited_flights}},
trips AS (
  SELECT b.booking_id, b.passenger_id, b.flight_id, f.departure_time,
         f._raw_arrival + to_days(CAST(f._days_fit AS INTEGER)) AS arrival_time
  FROM slb b JOIN fl_repaired f ON b.flight_id = f.flight_id
  WHERE b.passenger_id IS NOT NULL AND b.status <> 'CANCELLED' AND f._days_fit IS NOT NULL)
SELECT a.booking_id, a.passenger_id, a.flight_id, a.departure_time, a.arrival_time, count(*) AS overlapping_trips
FROM trips a JOIN trips b ON a.passenger_id = b.passenger_id AND a.booking_id <> b.booking_id
  AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
GROUP BY ALL
