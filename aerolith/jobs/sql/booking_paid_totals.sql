WITH {{silver}},
pp AS (SELECT booking_id, count(*) AS n, sum(CAST(amount AS DECIMAL(38,6))) AS s FROM slp WHERE amount IS NOT NULL AND booking_id IS NOT NULL GROUP BY booking_id)
SELECT b.booking_id, b.status, CAST(coalesce(pp.n, 0) AS BIGINT) AS payment_count, coalesce(CAST(pp.s AS DOUBLE), 0.0) AS paid_amount
FROM slb b LEFT JOIN pp ON b.booking_id = pp.booking_id
