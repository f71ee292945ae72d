WITH {{audited_flights}},
events AS (
  SELECT source AS city, departure_time AS moment, 1 AS dep, 0 AS arr FROM af
  UNION ALL SELECT destination, arrival_time, 0, 1 FROM af WHERE duration_hours BETWEEN 0 AND 8),
known AS (SELECT * FROM events WHERE city IS NOT NULL AND moment IS NOT NULL),
spans AS (
  SELECT DISTINCT city, moment, sum(dep) OVER span AS dep, sum(arr) OVER span AS arr FROM known
  WINDOW span AS (PARTITION BY city ORDER BY moment RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING)),
peaks AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY dep + arr DESC, moment) AS n FROM spans)
SELECT t.city, CAST(t.departures AS BIGINT) AS departures, CAST(t.arrivals AS BIGINT) AS arrivals, p.moment AS peak_start,
       CAST(p.dep AS BIGINT) AS peak_departures, CAST(p.arr AS BIGINT) AS peak_arrivals
FROM (SELECT city, sum(dep) AS departures, sum(arr) AS arrivals FROM known GROUP BY city) t JOIN peaks p ON p.city = t.city AND p.n = 1
