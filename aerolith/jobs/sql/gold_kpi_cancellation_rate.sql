WITH {{gold}}
SELECT airline, round(CAST(count_if(status = 'CANCELLED') AS DOUBLE) / count(*) * 100, 6) AS cancellation_rate_pct FROM gfb WHERE airline IS NOT NULL GROUP BY airline
