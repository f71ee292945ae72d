WITH {{silver}}
SELECT 'flights' AS table_name, (SELECT count(*) FROM flights_text) AS raw_rows, (SELECT count(*) FROM flights_text) - (SELECT count(*) FROM brf) AS blank_rows,
       (SELECT count(*) FROM brf) - (SELECT count(*) FROM slf) AS duplicates_removed, (SELECT count(*) FROM slf) AS silver_rows
UNION ALL
SELECT 'bookings' AS table_name, (SELECT count(*) FROM bookings) AS raw_rows, (SELECT count(*) FROM bookings) - (SELECT count(*) FROM brb) AS blank_rows,
       (SELECT count(*) FROM brb) - (SELECT count(*) FROM slb) AS duplicates_removed, (SELECT count(*) FROM slb) AS silver_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS raw_rows, (SELECT count(*) FROM payments) - (SELECT count(*) FROM brp) AS blank_rows,
       (SELECT count(*) FROM brp) - (SELECT count(*) FROM slp) AS duplicates_removed, (SELECT count(*) FROM slp) AS silver_rows
UNION ALL
SELECT 'passengers' AS table_name, (SELECT count(*) FROM passengers) AS raw_rows, (SELECT count(*) FROM passengers) - (SELECT count(*) FROM brs) AS blank_rows,
       (SELECT count(*) FROM brs) - (SELECT count(*) FROM sls) AS duplicates_removed, (SELECT count(*) FROM sls) AS silver_rows
