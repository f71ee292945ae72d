WITH {{audited_flights}}
SELECT 'duplicate_flight_id' AS check_name, CAST(count(*) - count(DISTINCT flight_id) - max(CASE WHEN flight_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS violations FROM af
UNION ALL SELECT 'negative_duration', CAST(count_if(duration_hours < 0) AS BIGINT) FROM af
