SELECT CASE WHEN status IS NULL OR status = 'INVALID' THEN 'UNKNOWN' ELSE status END AS status, count(*) AS booking_count
FROM bookings GROUP BY 1
