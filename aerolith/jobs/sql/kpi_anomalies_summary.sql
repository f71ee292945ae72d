WITH {{anomaly_log}}
SELECT issue, count(*) AS count FROM alog GROUP BY issue
