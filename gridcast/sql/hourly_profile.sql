-- with: wide
SELECT series, area_id, CAST(hour(startTime) AS INTEGER) AS hour,
       avg(actual) AS mean_actual, stddev_samp(actual) AS std_actual,
       avg(forecast) AS mean_forecast, stddev_samp(forecast) AS std_forecast,
       stddev_samp(forecast) - stddev_samp(actual) AS std_diff
FROM wide GROUP BY ALL
