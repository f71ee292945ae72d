WITH {{gold}}
SELECT source, destination, count(*) AS total_bookings FROM gfb WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY source, destination
