-- with: wide
SELECT series, area_id, startTime, actual,
       CASE WHEN count(actual) OVER f >= 144 THEN avg(actual) OVER f END AS actual_mean_7d,
       CASE WHEN count(actual) OVER f >= 144 THEN stddev_samp(actual) OVER f END AS actual_std_7d,
       CASE WHEN count(forecast) OVER f >= 144 THEN avg(forecast) OVER f END AS forecast_mean_7d,
       CASE WHEN count(forecast) OVER f >= 144 THEN stddev_samp(forecast) OVER f END AS forecast_std_7d
FROM wide
WINDOW f AS (PARTITION BY series, area_id ORDER BY startTime
             ROWS BETWEEN 335 PRECEDING AND CURRENT ROW)
