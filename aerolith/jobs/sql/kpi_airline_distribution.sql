WITH {{audited_flights}}
SELECT airline, count(*) AS flight_count,
       (round_even((CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM af) * 100) * 100, 0) / 100) AS pct_of_total
FROM af GROUP BY airline
