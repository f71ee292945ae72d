WITH {{bronze}}
SELECT airline AS raw_airline, CASE WHEN airline IS NULL OR array_to_string(list_transform(regexp_extract_all(regexp_replace(airline, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') IN ('', 'Nan', 'Unknown') THEN 'Unknown' ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(airline, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '(\pL+|[^\pL]+)'), lambda r: upper(r[1]) || lower(r[2:])), '') END AS airline, count(*) AS row_count
FROM brf GROUP BY airline
