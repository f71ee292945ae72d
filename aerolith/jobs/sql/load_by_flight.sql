WITH {{audited_flights}}
, bk AS (SELECT flight_id, count(*) AS n FROM bookings WHERE flight_id IS NOT NULL GROUP BY flight_id)
SELECT af.flight_id, af.airline, af.route, CAST(coalesce(bk.n, 0) AS BIGINT) AS booking_count
FROM af LEFT JOIN bk ON af.flight_id = bk.flight_id
