WITH {{bronze}}
SELECT 'flights' AS table_name, count(*) AS row_count FROM brf
UNION ALL SELECT 'bookings', count(*) FROM brb
UNION ALL SELECT 'payments', count(*) FROM brp
UNION ALL SELECT 'passengers', count(*) FROM brs
