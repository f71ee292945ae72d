WITH bk AS (SELECT *, row_number() OVER () AS _ord FROM bookings),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY _ord) AS _n FROM bk) t WHERE _n = 1)
SELECT CASE WHEN status IS NULL OR status = 'INVALID' THEN 'UNKNOWN' ELSE status END AS status, count(*) AS booking_count
FROM firsts GROUP BY 1
