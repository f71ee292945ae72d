WITH {{gold}}
SELECT coalesce(CAST(sum(CAST(CASE WHEN is_valid_payment THEN amount END AS DECIMAL(38,6))) AS DOUBLE), 0.0) AS total_revenue,
       CAST(count_if(is_valid_payment) AS BIGINT) AS valid_payments, CAST(count_if(NOT is_valid_payment) AS BIGINT) AS invalid_payments FROM gfp
