WITH {{audited_passengers}},
{{audited_payments}},
bc AS (SELECT passenger_id, count(*) AS n, count_if(status = 'CANCELLED') AS c FROM bookings WHERE passenger_id IS NOT NULL GROUP BY passenger_id),
pairs AS (SELECT DISTINCT passenger_id, booking_id FROM bookings WHERE passenger_id IS NOT NULL AND booking_id IS NOT NULL),
paid AS (SELECT booking_id, sum(CAST(amount AS DECIMAL(38,6))) AS s FROM ap WHERE amount IS NOT NULL AND booking_id IS NOT NULL GROUP BY booking_id),
rev AS (SELECT pairs.passenger_id, sum(paid.s) AS s FROM pairs JOIN paid ON pairs.booking_id = paid.booking_id GROUP BY pairs.passenger_id)
SELECT p.passenger_id, CAST(coalesce(bc.n, 0) AS BIGINT) AS bookings, CAST(coalesce(bc.c, 0) AS BIGINT) AS cancelled_bookings,
       coalesce(CAST(rev.s AS DOUBLE), 0.0) AS paid_amount
FROM apass p LEFT JOIN bc ON p.passenger_id = bc.passenger_id LEFT JOIN rev ON p.passenger_id = rev.passenger_id
