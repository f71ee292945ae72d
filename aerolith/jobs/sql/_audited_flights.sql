fl_raw AS (SELECT *, row_number() OVER () AS _ord FROM flights),
fl_numbered AS (SELECT *, row_number() OVER (PARTITION BY flight_id, airline, source, destination, departure_time, arrival_time, duration ORDER BY _ord) AS _copy_no FROM fl_raw),
fl_dropped AS (SELECT * FROM fl_numbered WHERE _copy_no > 1),
fl_kept AS (
  SELECT *, count(*) OVER (PARTITION BY flight_id) AS _id_rows,
         row_number() OVER (PARTITION BY flight_id ORDER BY _ord) AS _id_no
  FROM fl_numbered WHERE _copy_no = 1),
fl_renamed AS (
  SELECT *, flight_id AS _original_id,
         CASE WHEN flight_id IS NOT NULL AND _id_rows > 1 THEN flight_id || '-DUP' || CAST(_id_no AS VARCHAR) ELSE flight_id END AS _new_id
  FROM fl_kept),
fl_fit AS (
  SELECT *, date_diff('microsecond', departure_time, arrival_time) AS _raw_us FROM fl_renamed),
fl_days AS (
  SELECT *, CASE WHEN _raw_us BETWEEN 0 AND 28800000000 THEN 0
                 WHEN _raw_us + 86400000000 BETWEEN 0 AND 28800000000 THEN 1
                 WHEN _raw_us + 2 * 86400000000 BETWEEN 0 AND 28800000000 THEN 2
                 WHEN _raw_us + 3 * 86400000000 BETWEEN 0 AND 28800000000 THEN 3 END AS _days_fit
  FROM fl_fit),
fl_repaired AS (
  SELECT _new_id AS flight_id, coalesce(airline, 'UNKNOWN') AS airline, source, destination, departure_time,
         arrival_time + to_days(CAST(coalesce(_days_fit, 3) AS INTEGER)) AS arrival_time,
         (airline IS NULL OR airline = 'UNKNOWN') AS airline_reported_missing,
         (_raw_us + coalesce(_days_fit, 3) * 86400000000) / 3600000000.0 AS duration_hours,
         _ord, _original_id, _days_fit, coalesce(_days_fit, -1) <> 0 AS _repaired,
         arrival_time AS _raw_arrival, _raw_us
  FROM fl_days),
fl_routed AS (
  SELECT *, coalesce(CAST(arrival_time AS DATE) > CAST(departure_time AS DATE), false) AS is_overnight,
         source || '-' || destination AS route
  FROM fl_repaired),
fl_route_stats AS (
  SELECT route, avg(duration_hours) AS _m, coalesce(stddev_samp(duration_hours), 0.0) AS _s
  FROM fl_routed WHERE route IS NOT NULL GROUP BY route),
af AS (
  SELECT r.*, s._m AS route_mean_hours, coalesce(s._s, 0.0) AS route_std_hours,
         coalesce(s._s > 0 AND abs(r.duration_hours - s._m) > 2 * s._s, false) AS duration_anomaly_flag
  FROM fl_routed r LEFT JOIN fl_route_stats s ON r.route = s.route)
