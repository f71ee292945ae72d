WITH {{silver}},
times AS (
  SELECT flight_id, departure_time, arrival_time, list_transform([departure_time, arrival_time], lambda t: coalesce(
    epoch(try_strptime(regexp_extract(t, '^([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm])$', 1), '%I:%M:%S %p')),
    epoch(try_strptime(regexp_extract(t, '^([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})$', 1), '%H:%M:%S')),
    epoch(try_strptime(regexp_extract(t, '^([0-9]{1,2}:[0-9]{2})$', 1), '%H:%M')),
    epoch(try_strptime(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$', 1), '%Y-%m-%d %H:%M:%S')))) AS s
  FROM slf WHERE calculated_duration_hours IS NULL)
SELECT flight_id, departure_time, arrival_time,
       round_even((((s[2] - s[1]) % 86400 + 86400) % 86400) / 3600.0 * 100, 0) / 100 AS calculated_duration_hours
FROM times WHERE s[1] IS NOT NULL AND s[2] IS NOT NULL
