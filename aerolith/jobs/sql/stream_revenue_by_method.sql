WITH pm AS (SELECT *, row_number() OVER () AS _ord FROM payments),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _ord) AS _n FROM pm) t WHERE _n = 1),
c AS (SELECT payment_method, (CASE WHEN coalesce(regexp_matches(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) THEN TRY_CAST(regexp_replace(amount, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END) AS amount FROM firsts)
SELECT payment_method, coalesce(CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_revenue, count(amount) AS tx_count,
       CAST(count_if(amount IS NULL) AS BIGINT) AS invalid_count
FROM c WHERE payment_method IS NOT NULL GROUP BY payment_method
