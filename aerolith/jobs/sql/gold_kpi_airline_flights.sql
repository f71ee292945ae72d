WITH {{gold}}
SELECT airline, count(*) AS total_flights_operated FROM gdf WHERE airline IS NOT NULL GROUP BY airline
