WITH {{audited_payments}}
SELECT count(amount) AS count, round(avg(amount), 6) AS mean, round(stddev_samp(amount), 6) AS std, min(amount) AS min,
       round(quantile_cont(amount, 0.25), 6) AS p25, round(quantile_cont(amount, 0.5), 6) AS p50, round(quantile_cont(amount, 0.75), 6) AS p75, max(amount) AS max
FROM ap
