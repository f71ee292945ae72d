WITH {{gold}},
brev AS (SELECT booking_id, sum(CAST(amount AS DECIMAL(38,6))) AS _dec, count(*) AS _paid FROM gfp WHERE is_valid_payment AND booking_id IS NOT NULL GROUP BY booking_id),
pr AS (SELECT b.source, b.destination, count(*) AS bookings, coalesce(CAST(sum(r._dec) AS DOUBLE), 0.0) AS revenue
       FROM gfb b LEFT JOIN brev r ON b.booking_id = r.booking_id
       WHERE b.source IS NOT NULL AND b.destination IS NOT NULL GROUP BY b.source, b.destination)
SELECT source, destination, bookings, revenue, CAST(rank() OVER (ORDER BY bookings DESC) AS INTEGER) AS bookings_rank,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM pr
