WITH {{gold}},
fl AS (SELECT airline, count(*) AS n FROM gdf WHERE airline IS NOT NULL GROUP BY airline),
du AS (SELECT airline, avg(calculated_duration_hours) AS d FROM gdf WHERE airline IS NOT NULL GROUP BY airline),
ca AS (SELECT airline, CAST(count_if(status = 'CANCELLED') AS DOUBLE) / count(*) * 100 AS c FROM gfb WHERE airline IS NOT NULL GROUP BY airline)
SELECT fl.airline, fl.n AS total_flights_operated, round(100.0 * fl.n / (SELECT count(*) FROM gdf), 6) AS share_pct,
       round(du.d, 6) AS avg_duration_hours, round(ca.c, 6) AS cancellation_rate_pct
FROM fl LEFT JOIN du ON fl.airline = du.airline LEFT JOIN ca ON fl.airline = ca.airline
