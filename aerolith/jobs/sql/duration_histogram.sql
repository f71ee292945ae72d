WITH {{audited_flights}}
, b AS (
  SELECT CASE WHEN duration_hours < 0 THEN 0 WHEN duration_hours >= 10 THEN 21 ELSE CAST(floor(duration_hours / 0.5) AS INTEGER) + 1 END AS bucket,
         duration_anomaly_flag FROM af WHERE duration_hours IS NOT NULL)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CASE WHEN bucket = 0 THEN NULL ELSE CAST(0.0 + (bucket - 1) * 0.5 AS DOUBLE) END AS bucket_lo,
       CASE WHEN bucket = 21 THEN NULL ELSE CAST(0.0 + bucket * 0.5 AS DOUBLE) END AS bucket_hi,
       count(*) AS flight_count, CAST(count_if(duration_anomaly_flag) AS BIGINT) AS outlier_count
FROM b GROUP BY bucket
