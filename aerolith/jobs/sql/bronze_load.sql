WITH {{bronze}}
SELECT 'flights' AS table_name, _nulled_cells AS nulled_cells FROM brf
UNION ALL SELECT 'bookings', _nulled_cells FROM brb
UNION ALL SELECT 'payments', _nulled_cells FROM brp
UNION ALL SELECT 'passengers', _nulled_cells FROM brs
