WITH {{gold}}
SELECT airline, round(avg(calculated_duration_hours), 6) AS avg_duration_hours FROM gdf WHERE airline IS NOT NULL GROUP BY airline
