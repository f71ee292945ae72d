WITH {{gold}},
brev AS (SELECT booking_id, sum(CAST(amount AS DECIMAL(38,6))) AS _dec, count(*) AS _paid FROM gfp WHERE is_valid_payment AND booking_id IS NOT NULL GROUP BY booking_id)
SELECT b.airline, count(*) AS bookings, CAST(count_if(r._paid > 0) AS BIGINT) AS paid_bookings, coalesce(CAST(sum(r._dec) AS DOUBLE), 0.0) AS revenue
FROM gfb b LEFT JOIN brev r ON b.booking_id = r.booking_id WHERE b.airline IS NOT NULL GROUP BY b.airline
