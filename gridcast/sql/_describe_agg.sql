-- with: wide
SELECT series, area_id,
       CAST(count(actual) AS DOUBLE) AS a_count, avg(actual) AS a_mean, stddev_samp(actual) AS a_std,
       min(actual) AS a_min, quantile_cont(actual, 0.05) AS a_p05, quantile_cont(actual, 0.25) AS a_p25,
       quantile_cont(actual, 0.5) AS a_p50, quantile_cont(actual, 0.75) AS a_p75,
       quantile_cont(actual, 0.95) AS a_p95, max(actual) AS a_max,
       CAST(count(forecast) AS DOUBLE) AS f_count, avg(forecast) AS f_mean, stddev_samp(forecast) AS f_std,
       min(forecast) AS f_min, quantile_cont(forecast, 0.05) AS f_p05, quantile_cont(forecast, 0.25) AS f_p25,
       quantile_cont(forecast, 0.5) AS f_p50, quantile_cont(forecast, 0.75) AS f_p75,
       quantile_cont(forecast, 0.95) AS f_p95, max(forecast) AS f_max
FROM wide GROUP BY series, area_id
